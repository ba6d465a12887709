"""Counting facts without a partner in the other feed."""

from __future__ import annotations

import datetime as dt

from linkkpi.operators.kpi import unpaired_facts

T0 = dt.datetime(2026, 5, 1, 0, 15)
T1 = dt.datetime(2026, 5, 1, 0, 30)
T2 = dt.datetime(2026, 5, 2, 23, 45)
SCHEMA = "DateTime_Key timestamp_ntz, NeAlias string, Slot string, Port string"


def test_pairs_follow_the_join_keys(spark):
    radio = spark.createDataFrame(
        [
            (T0, "A", "4", "2"),   # pairs
            (T0, "A", "4", "2"),   # repeated row, pairs too
            (T1, "A", "4", "2"),   # RF has this key at T0 only
            (T0, "A", None, "2"),  # no slot: never pairs
            (T2, "B", "5", "1"),   # pairs, another day
        ],
        SCHEMA,
    )
    rf = spark.createDataFrame(
        [
            (T0, "A", "4", "2"),
            (T0, "A", None, "2"),  # equal NULL slots still do not pair
            (T2, "B", "5", "1"),
            (T2, "B", "5", "3"),   # other port
        ],
        SCHEMA,
    )
    got = {tuple(r) for r in unpaired_facts(rf, radio).collect()}
    assert got == {
        (dt.date(2026, 5, 1), "A", "radio", 4, 2),
        (dt.date(2026, 5, 2), "B", "radio", 1, 0),
        (dt.date(2026, 5, 1), "A", "rf", 2, 1),
        (dt.date(2026, 5, 2), "B", "rf", 2, 1),
    }


def test_counts_cover_every_fact(spark, data_root):
    from pyspark.sql import functions as F

    from linkkpi.feeds import RADIO, RF
    from linkkpi.operators.facts import classify, facts
    from linkkpi.plans import jobs
    from linkkpi.sources.tables import readings

    path = f"{data_root}/sf0.01"
    totals = {
        r["feed"]: (r["fact_rows"], r["unpaired_rows"])
        for r in jobs.unpaired_facts_job(spark, path)
        .groupBy("feed")
        .agg(F.sum("fact_rows").alias("fact_rows"), F.sum("unpaired_rows").alias("unpaired_rows"))
        .collect()
    }
    for feed in (RADIO, RF):
        assert totals[feed.name][0] == facts(classify(readings(spark, path, feed), feed), feed).count()
    # Some RF readings have no radio reading of the same element, slot, port and time.
    assert 0 < totals["rf"][1] < totals["rf"][0]
