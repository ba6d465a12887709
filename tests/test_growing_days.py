"""KPIs of days that gain and lose facts, against a full rebuild, on made-up facts."""

from __future__ import annotations

import datetime as dt
import random

from linkkpi.feeds import KPI_COLUMNS, RADIO, RF
from linkkpi.operators.kpi import kpi_daily, kpi_hourly, kpi_hourly_with_new_facts
from linkkpi.plans import refresh
from linkkpi.sinks.store import Store

START = dt.datetime(2026, 5, 1)
KEYS = "DateTime_Key timestamp_ntz, NeAlias string, NeType string, Slot string, Port string"


def _facts(spark, rng, feed, days, rows=40):
    """Few times, elements and slots, so that new facts often meet old ones; some keys and types are null."""
    made = [
        (
            START + dt.timedelta(days=rng.choice(days), minutes=30 * rng.randrange(4)),
            rng.choice(["A", "B", None]),
            rng.choice(["T1", "T2", None]),
            rng.choice(["1", "2", None]),
            "1",
            float(-rng.randrange(90)),
        )
        for _ in range(rows)
    ]
    return spark.createDataFrame(made, f"{KEYS}, {feed.measure} double")


def _sorted(df):
    return sorted((tuple(r) for r in df.select(*KPI_COLUMNS).collect()), key=str)


def test_equal_a_full_rebuild_after_each_load(spark, work_dir):
    rng, store = random.Random(8), Store(spark, work_dir)
    grown = []
    loads = [("a", (0, 1), (RF, RADIO)), ("b", (0, 1), (RADIO,)), ("c", (1, 2), (RF, RADIO)), ("b", (1,), (RADIO,)), ("d", (0, 1, 2), (RF,))]
    for load_id, on, feeds in loads:
        before = store.fact_days(load_id)
        for feed in feeds:
            store.write_facts(_facts(spark, rng, feed, on), feed, load_id)
        days = {*before, *store.fact_days(load_id)}
        grown.append({day.day for day in refresh._outdated(store, days)[1]})
        refresh.refresh_days(store, days)
        rf, radio = store.facts(RF), store.facts(RADIO)
        assert _sorted(store.kpis("hourly")) == _sorted(kpi_hourly(rf, radio))
        assert _sorted(store.kpis("daily")) == _sorted(kpi_daily(rf, radio))
    # the second load "b" takes facts away from both of its days; all else only adds to days that have KPIs
    assert grown == [set(), {1, 2}, {2}, set(), {1, 2, 3}]

    current = store.parts()
    refresh.refresh_days(store)
    assert store.parts() == current


def test_rows_from_elsewhere_are_not_built_upon(spark, work_dir):
    """A day filled with KPIs that the facts don't give is built anew when it gets facts."""
    rng, store = random.Random(2), Store(spark, work_dir)
    other = spark.createDataFrame([(START, "A", "T1", 99.0, 99.0, 0.0)], "DateTime_Key timestamp_ntz, NeAlias string, NeType string, RFInputPower double, MaxRxLevel double, RSL_Deviation double")
    store.replace_kpi_days(other, "hourly")
    for feed in (RF, RADIO):
        store.write_facts(_facts(spark, rng, feed, (0,)), feed, "a")
    refresh.refresh_days(store)
    assert _sorted(store.kpis("hourly")) == _sorted(kpi_hourly(store.facts(RF), store.facts(RADIO)))


def test_few_new_facts_leave_the_others_in_place(spark):
    rng = random.Random(3)
    rf, radio = (_facts(spark, rng, feed, (0,)) for feed in (RF, RADIO))
    grown = kpi_hourly_with_new_facts(kpi_hourly(rf, radio), rf, radio, rf.limit(1), radio.limit(0))
    plan = grown._jdf.queryExecution().executedPlan().toString()
    assert sum("BroadcastHashJoin" in line and "LeftSemi" in line for line in plan.splitlines()) == 2
