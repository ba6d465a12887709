"""Reading the legacy KPI stores: migration and snapshot audit.

The legacy stores appended every recomputed group after each load, so a key
can hold several snapshots, and they stored each maximum under the other's
name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkkpi.feeds import KPI_COLUMNS
from linkkpi.operators.kpi import deviation

KEY = ("grain", "DateTime_Key", "NeAlias", "NeType")
VERSION = ("RFInputPower", "MaxRxLevel", "RSL_Deviation")


def _with_grain(hourly: DataFrame, daily: DataFrame) -> DataFrame:
    return hourly.select(F.lit("hourly").alias("grain"), *KPI_COLUMNS).unionByName(
        daily.select(F.lit("daily").alias("grain"), *KPI_COLUMNS)
    )


def migrate(hourly_store: DataFrame, daily_store: DataFrame) -> DataFrame:
    """Distinct snapshots of both stores, relabelled correctly.

    Rows equal in all six columns (NULLs equal) collapse into one; differing
    snapshots stay.  The stored RFInputPower becomes MaxRxLevel and the
    stored MaxRxLevel becomes RFInputPower.
    """
    rows = _with_grain(hourly_store, daily_store).distinct()
    return rows.select(
        "grain",
        "DateTime_Key",
        "NeAlias",
        "NeType",
        F.col("MaxRxLevel").alias("RFInputPower"),
        F.col("RFInputPower").alias("MaxRxLevel"),
        "RSL_Deviation",
    )


def settled(hourly_store: DataFrame, daily_store: DataFrame) -> DataFrame:
    """One correctly labelled row for each key of the legacy stores.

    Each measure is the greatest of the key's snapshots, and the deviation is
    computed from these two; stored deviations may be stale.
    """
    return (
        migrate(hourly_store, daily_store)
        .groupBy(*KEY)
        .agg(F.max("RFInputPower").alias("RFInputPower"), F.max("MaxRxLevel").alias("MaxRxLevel"))
        .withColumn("RSL_Deviation", deviation(F.col("MaxRxLevel"), F.col("RFInputPower")))
    )


def snapshot_conflicts(hourly_store: DataFrame, daily_store: DataFrame) -> DataFrame:
    """KPI keys holding two or more differing snapshots, with copies, versions and deviation spread.

    Versions (distinct value triples, NULLs equal) are counted first, with
    partial counts before the shuffle, so any number of identical copies of
    one snapshot collapses where it is read; the per-key totals then
    aggregate the far fewer version rows.
    """
    rows = _with_grain(hourly_store, daily_store)
    versions = rows.groupBy(*KEY, *VERSION).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = versions.groupBy(*KEY).agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.max("RSL_Deviation").alias("max_deviation"),
        F.min("RSL_Deviation").alias("min_deviation"),
    )
    return per_key.filter(F.col("versions") >= 2)
