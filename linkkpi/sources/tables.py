"""Landed tables: readings of both feeds, delivered files and the legacy KPI stores.

Each reader passes an explicit schema: all feed fields are text exactly as
delivered, so nothing is inferred or silently typed, and Parquet reads only
the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkkpi.feeds import RADIO, RF, Feed
from linkkpi.sources.inbox import DELIVERY_SCHEMA

LEGACY_KPI_SCHEMA = (
    "DateTime_Key timestamp_ntz, NeAlias string, NeType string, RFInputPower double, "
    "MaxRxLevel double, RSL_Deviation double"
)


def _readings_schema(feed: Feed) -> str:
    return "source_file string, line_no int, " + ", ".join(f"{c} string" for c in feed.reading_columns)


TABLE_SCHEMAS = {
    "radio_readings": _readings_schema(RADIO),
    "rf_readings": _readings_schema(RF),
    "feed_files": DELIVERY_SCHEMA,
    "agg_slot_hourly": LEGACY_KPI_SCHEMA,
    "agg_slot_daily": LEGACY_KPI_SCHEMA,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` (``<tables_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    """Landed readings of ``feed``."""
    return read_table(spark, tables_dir, "radio_readings" if feed is RADIO else "rf_readings")


def deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")
