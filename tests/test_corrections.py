"""A file that is delivered again replaces its earlier delivery's facts, rejected lines and KPIs."""

from __future__ import annotations

import datetime as dt

from linkkpi.feeds import KPI_COLUMNS, RADIO, RF
from linkkpi.plans.refresh import load_corrections
from linkkpi.sinks.store import Store
from linkkpi.sources.inbox import DELIVERY_SCHEMA
from tests import feeds_fixture as fx

HEADER, GOOD_LINE = fx.RADIO_BODY.splitlines()[:2]
BAD_LINE = GOOD_LINE.replace("-40.0", "N/A")
NEXT_DAY = fx.LATE_BODY.replace("2020-03-12", "2020-03-13")


def _load(spark, store, rows, load_id):
    load_corrections(spark.createDataFrame(rows, DELIVERY_SCHEMA), store, load_id)


def _kpis(store, grain="hourly"):
    return sorted(tuple(r) for r in store.kpis(grain).select(*KPI_COLUMNS).collect())


def _state(store):
    facts = [sorted((r["file_id"], r["line_no"]) for r in store.facts(f).collect()) for f in (RADIO, RF)]
    return facts, sorted(r["file_id"] for r in store.line_rejects().collect()), _kpis(store), _kpis(store, "daily")


def _again(file_id, body, hours=5):
    return (file_id, fx.RADIO_NAME, fx.T0 + dt.timedelta(hours=hours), body)


def test_replaces_facts_rejects_and_kpis(spark, work_dir):
    store = Store(spark, work_dir)
    radio, rf = fx.FIRST
    _load(spark, store, [(*radio[:3], f"{fx.RADIO_BODY}{BAD_LINE}\n"), rf], "first")
    assert store.line_rejects().count() == 1 and len(_kpis(store)) == 3

    _load(spark, store, [_again(8, f"{HEADER}\n{GOOD_LINE}\n")], "second")
    (radio_facts, rf_facts), rejected, hourly, _ = _state(store)
    assert {f for f, _ in radio_facts} == {8} and {f for f, _ in rf_facts} == {2}
    assert rejected == []
    assert hourly == [(fx.H0, "NE1", "T1", -42.0, -40.0, -2.0)]

    before = _state(store)
    _load(spark, store, [_again(8, f"{HEADER}\n{GOOD_LINE}\n")], "third")
    _load(spark, store, [_again(7, fx.RADIO_BODY, hours=1)], "older-than-the-last")
    assert _state(store) == before

    _load(spark, store, [_again(9, f"{HEADER}\n", hours=6)], "header-only")
    assert _state(store) == (([[], rf_facts]), [], [], [])


def test_grouping_into_loads_does_not_matter(spark, tmp_path):
    rows = [*fx.FIRST, _again(8, NEXT_DAY), _again(9, fx.LATE_BODY, hours=6)]
    together, apart = Store(spark, str(tmp_path / "together")), Store(spark, str(tmp_path / "apart"))
    _load(spark, together, rows, "all")
    for row in rows:
        _load(spark, apart, [row], f"file-{row[0]}")
    assert _state(together) == _state(apart)
    assert _kpis(apart) == [(fx.H1, "NE1", "T1", -41.0, -43.0, 2.0)]
