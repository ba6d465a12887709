"""Deviations that append mode keeps serving after they fell."""

from __future__ import annotations

import datetime as dt

from linkkpi.operators.kpi import stale_deviations

H0 = dt.datetime(2026, 5, 1, 10, 0)
H1 = dt.datetime(2026, 5, 1, 11, 0)
SNAPSHOT = "DateTime_Key timestamp_ntz, NeAlias string, NeType string, RSL_Deviation double, load_id string"
CURRENT = "DateTime_Key timestamp_ntz, NeAlias string, NeType string, RSL_Deviation double"


def test_keys_whose_served_value_is_not_current(spark):
    snapshots = spark.createDataFrame(
        [
            (H0, "A", "T", 5.0, "l1"),
            (H0, "A", "T", 3.0, "l2"),    # fell to 3; 5 is still served
            (H1, "A", "T", 2.0, "l1"),
            (H1, "A", "T", 2.0, "l2"),    # unchanged: not stale
            (H0, "B", "T", None, "l1"),   # NULL both sides: equal
            (H0, "C", "T", 1.0, "l1"),    # no current row: left out
        ],
        SNAPSHOT,
    )
    current = spark.createDataFrame(
        [(H0, "A", "T", 3.0), (H1, "A", "T", 2.0), (H0, "B", "T", None), (H1, "D", "T", 4.0)], CURRENT
    )
    got = [tuple(r) for r in stale_deviations(snapshots, current).collect()]
    assert got == [(H0, "A", "T", 5.0, 3.0, 2)]


def test_served_never_below_current(spark, data_root):
    from pyspark.sql import functions as F

    from linkkpi.plans import jobs

    report = jobs.stale_deviation_report_job(spark, f"{data_root}/sf0.001")
    assert report.columns == [
        "DateTime_Key", "NeAlias", "NeType", "served_deviation", "current_deviation", "snapshots"
    ]
    # Facts only grow, so each later snapshot covers more pairs; the greatest stored value is at least the current one.
    assert report.filter(F.col("served_deviation") < F.col("current_deviation") - 1e-9).count() == 0
    assert report.filter(F.col("snapshots") < 2).count() == 0
