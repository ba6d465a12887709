"""Reports on the network's state, on made-up readings."""

from __future__ import annotations

import datetime as dt
import math

from linkkpi.operators.network import element_register, fade_profile, link_outages, missing_feed_files, network_islands


def _at(hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 5, 1, hour, minute)


def test_missing_files_by_source(spark):
    names = [
        "SOEM1_TN_RADIO_LINK_POWER_20260501_001500_a.txt",
        "SOEM1_TN_RADIO_LINK_POWER_20260501_012959_a.txt",
        "SOEM1_TN_RADIO_LINK_POWER_20260501_012959_a.txt",
        "SOEM1_TN_RFInputPower_20260501_003000_a.txt",
        "SOEM1_TN_RFInputPower_20260501_000000.txt",
        "SOEM1_TN_RFInputPower_20260231_000000.txt",  # no such day
        "SOEM1_TN_RFInputPower_20260501_100000_a.csv",
    ]
    got = {tuple(r) for r in missing_feed_files(spark.createDataFrame([(n,) for n in names], "file_name string")).collect()}
    assert got == {
        ("radio", "_a", _at(0, 30), _at(1, 0), 3),
        ("rf", "_a", _at(0, 15), _at(0, 15), 1),
        ("rf", "_a", _at(0, 45), _at(1, 15), 3),
        ("radio", "", _at(0), _at(0), 1),
    }


def test_outages_run_until_all_rows_are_healthy(spark):
    rows = [
        ("A", "x", 0, "-"),
        ("A", "x", 1, "link-down"),
        ("A", "x", 1, "-"),
        ("A", "x", 3, "timeout"),
        ("A", "x", 3, "timeout"),
        ("A", "x", 4, "-"),
        ("A", "x", 5, "timeout"),
        ("A", "x", 6, ""),
        ("B", "x", 2, "-"),
        (None, "x", 2, "timeout"),
    ]
    readings = spark.createDataFrame(
        [(a, o, f"2026-05-01 0{h}:00:00", s) for a, o, h, s in rows],
        "NeAlias string, Object string, Time string, FailureDescription string",
    )
    assert sorted(tuple(r) for r in link_outages(readings).drop("recovered").collect()) == [
        ("A", "x", _at(1), _at(3), 2, ["link-down", "timeout"]),
        ("A", "x", _at(5), _at(5), 1, ["timeout"]),
    ]
    assert {r["started"]: r["recovered"] for r in link_outages(readings).collect()} == {_at(1): _at(4), _at(5): None}


def test_spellings_of_one_element(spark):
    time = "2026-05-01 01:00:00"
    rows = [("NE1", "T1", time)] * 3 + [("ne1", "T2", "bad")] * 2 + [("NE1 ", "T2", "2026-05-01 02:00:00")]
    rows += [("b", None, "bad"), ("B", None, "bad"), (None, "T1", time)]
    readings = spark.createDataFrame(rows, "NeAlias string, NeType string, Time string")
    assert {tuple(r) for r in element_register(readings).collect()} == {
        ("NE1", "NE1", "T1", 3, _at(1), _at(2)),
        ("ne1", "NE1", "T1", 2, _at(1), _at(2)),
        ("NE1 ", "NE1", "T1", 1, _at(1), _at(2)),
        ("b", "B", None, 1, None, None),
        ("B", "B", None, 1, None, None),
    }


def test_islands_need_a_far_end_that_is_a_terminal(spark):
    facts = [("A", "a1", "b1"), ("B", "b1", "c1"), ("c", "c1", ""), ("D", "d1", "gone"), ("E", "e1", "gone"), ("F", "", "")]
    register = spark.createDataFrame([(n, n.upper()) for n in "ABcDEF"], "NeAlias string, element string")
    got = network_islands(spark.createDataFrame(facts, "NeAlias string, TID string, FarEndTID string"), register)
    assert {tuple(r) for r in got.collect()} == {
        ("A", "A", 3), ("B", "A", 3), ("C", "A", 3), ("D", "D", 1), ("E", "E", 1), ("F", "F", 1),
    }


def test_fade_levels_hold_their_places(spark):
    groups = {("A", "1"): [float(-(i * 37 % 5000)) for i in range(20_000)], ("A", None): [-40.0], ("B", "1"): [-3.0, -1.0, -2.0, -9.0]}
    rows = [(a, s, "1", v) for (a, s), values in groups.items() for v in values]
    got = fade_profile(spark.createDataFrame(rows, "NeAlias string, Slot string, Port string, MaxRxLevel double")).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[row["NeAlias"], row["Slot"]])
        assert row["readings"] == len(values)
        for level, share in ((row["median_level"], 0.5), (row["low_level"], 0.01)):
            places = [i for i, v in enumerate(values, 1) if v == level]
            assert min(abs(p - share * len(values)) for p in places) <= max(1, math.ceil(len(values) / 1000))
        assert row["fade_depth"] == row["median_level"] - row["low_level"] >= 0
