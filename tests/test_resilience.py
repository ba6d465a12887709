"""Single points of failure and cut-off elements against brute force, on made-up networks."""

from __future__ import annotations

import datetime as dt
import random

from linkkpi.operators import resilience
from linkkpi.operators.components import components
from linkkpi.operators.resilience import outage_reach, radio_links, single_points_of_failure

START = dt.datetime(2026, 5, 1, 20)


def _network(seed: int, elements: int, links: int) -> list[tuple]:
    """Links (element, Object, TID, FarEndTID); some terminals have several owners, some far ends don't exist."""
    rng = random.Random(seed)
    names = [f"n{i:02d}" for i in range(elements)]
    rows = []
    for i in range(links):
        near, far = rng.choice(names), rng.choice(names)
        own = "shared" if rng.random() < 0.06 else near.upper()
        other = rng.choice(["shared", "", "gone"]) if rng.random() < 0.12 else far.upper()
        rows.append((near, f"{own}_{other}_{i % 2}", own, other))
    return sorted(set(rows))


def _parts(elements, joins) -> list[set]:
    part = {e: {e} for e in elements}
    for a, b in joins:
        if a in part and b in part and part[a] is not part[b]:
            part[a] |= part[b]
            for e in part[b]:
                part[e] = part[a]
    return list({id(p): p for p in part.values()}.values())


def _joins(rows) -> list[tuple]:
    owners = {}
    for element, _, own, _ in rows:
        owners.setdefault(own, set()).add(element)
    return [(e, o, other) for e, o, _, far in rows if far for other in owners.get(far, ()) if other != e]


LINKS = "element string, Object string, TID string, FarEndTID string"


def test_single_points_of_failure_equal_brute_force(spark):
    chain = [(f"p{i}", "x", f"P{i}", f"P{i + 1}") for i in range(4)]
    ring = [(f"q{i}", "x", f"Q{i}", f"Q{(i + 1) % 5}") for i in range(5)]
    tail = [("q2", "y", "Q2", "R"), ("r", "x", "R", "")]
    for rows in (_network(1, 30, 34) + chain + ring + tail, _network(2, 24, 40)):
        want = set()
        joins = [(a, b) for a, _, b in _joins(rows)]
        for island in _parts({r[0] for r in rows}, joins):
            for lost in island:
                pieces = sorted(map(len, _parts(island - {lost}, joins)))
                if len(pieces) > 1:
                    want.add((lost, min(island), len(island), len(pieces), sum(pieces[:-1])))
        got = single_points_of_failure(spark.createDataFrame(rows, LINKS)).collect()
        assert want and len(got) == len(want)
        assert {tuple(r) for r in got} == want


def test_no_links_no_points_of_failure(spark):
    none = spark.createDataFrame([], LINKS)
    assert single_points_of_failure(none).collect() == []
    alone = spark.createDataFrame([("a", "x", "A", "gone"), ("b", "x", "", ""), (None, None, None, None)], LINKS)
    assert single_points_of_failure(alone).collect() == []


def test_cut_off_elements_equal_brute_force(spark):
    rng = random.Random(5)
    rows = _network(3, 16, 24)
    at = [START + dt.timedelta(hours=2 * i) for i in range(20)]
    outages = []
    for element, name in sorted({r[:2] for r in rows}):
        marks = sorted(rng.sample(range(20), rng.choice([0, 2, 3, 4, 6])))
        outages += [(element, name, at[a], at[b] if b is not None else None) for a, b in zip(marks[::2], marks[1::2] + [None])]
    links = spark.createDataFrame(rows, LINKS)
    table = spark.createDataFrame(outages, "element string, Object string, started timestamp_ntz, recovered timestamp_ntz")

    joins = _joins(rows)
    cut = {}
    for now in at:
        down = {(e, o) for e, o, a, b in outages if a <= now and (b is None or now < b)}
        up = [(a, b) for a, o, b in joins if (a, o) not in down]
        for island in _parts({r[0] for r in rows}, [(a, b) for a, _, b in joins]):
            main = min(_parts(island, up), key=lambda p: (-len(p), min(p)))
            for element in island - main:
                cut.setdefault(element, []).append(now)
    want = set()
    for element, times in cut.items():
        for now in times:
            if now - dt.timedelta(hours=2) not in times:
                end = next((t for t in at if t > now and t not in times), None)
                want.add((element, now, end))
    got = outage_reach(links, table).collect()
    assert want and len(got) == len(want)
    assert {tuple(r) for r in got} == want
    assert outage_reach(links, table.limit(0)).collect() == []


def test_a_failing_hop_gives_one_link_for_each_moment(spark, monkeypatch):
    hops = spark.createDataFrame([(f"n{i}", "x", f"N{i}", f"N{i + 1}") for i in range(6)], LINKS)
    hour = [dt.datetime(2026, 5, 1, i) for i in range(12)]
    outages = [(f"n{i}", "x", hour[2 * i + 1], hour[2 * i + 2]) for i in range(5)]
    table = spark.createDataFrame(outages, "element string, Object string, started timestamp_ntz, recovered timestamp_ntz")
    given = []

    def counted(links, *within):
        given.append(links.count())
        return components(links, *within)

    monkeypatch.setattr(resilience, "components", counted)
    assert outage_reach(hops, table).count() == 9
    # five hops fail one after the other: five are up when one recovers, which is when none fails, else four
    moments = len({at for row in outages for at in row[2:]})
    assert given[-1] == moments // 2 * (5 + 4)


def test_components_within_graphs_of_their_own(spark):
    links = spark.createDataFrame([(1, 1, 2), (1, 2, 3), (2, 2, 3), (2, 4, 4)], "at int, a long, b long")
    found = {tuple(r) for r in components(links, "at").select("at", "node", "component").collect()}
    assert found == {(1, 1, 1), (1, 2, 1), (1, 3, 1), (2, 2, 2), (2, 3, 2)}


def test_links_take_the_name_of_their_element(spark):
    facts = spark.createDataFrame([("a", "x", "A", "B"), ("A ", "x", "A", "B")], "NeAlias string, Object string, TID string, FarEndTID string")
    register = spark.createDataFrame([("a", "a"), ("A ", "a")], "NeAlias string, element string")
    assert [r.asDict() for r in radio_links(facts, register).collect()] == [
        {"element": "a", "Object": "x", "TID": "A", "FarEndTID": "B"}
    ]
