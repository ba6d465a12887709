"""Element types that only one feed reports."""

from __future__ import annotations

import datetime as dt

from linkkpi.operators.kpi import ne_type_conflicts

H = dt.datetime(2026, 5, 1, 10, 0)
SCHEMA = "DateTime_Key timestamp_ntz, NeAlias string, NeType string"


def _at(minute: int) -> dt.datetime:
    return H + dt.timedelta(minutes=minute)


def test_types_seen_by_one_feed_only(spark):
    rf = spark.createDataFrame(
        [
            (_at(0), "A", "T1"),
            (_at(15), "A", "T2"),   # radio never reports A as T2
            (_at(30), "A", "T2"),
            (_at(0), "B", "T9"),    # B has no radio rows in this hour: not a conflict
            (_at(75), "A", "T3"),   # next hour, radio agrees
        ],
        SCHEMA,
    )
    radio = spark.createDataFrame(
        [
            (_at(0), "A", "T1"),
            (_at(45), "A", "T4"),   # rf never reports A as T4
            (_at(70), "A", "T3"),
        ],
        SCHEMA,
    )
    got = {tuple(r) for r in ne_type_conflicts(rf, radio).collect()}
    assert got == {(H, "A", "T2", "rf", 2), (H, "A", "T4", "radio", 1)}


def test_finds_conflicts_in_the_tables(spark, data_root):
    from linkkpi.plans import jobs

    report = jobs.ne_type_conflicts_job(spark, f"{data_root}/sf0.01")
    assert report.filter("feed = 'rf'").count() > 0
