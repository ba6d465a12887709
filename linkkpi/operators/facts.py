"""Feed transforms: classify raw readings, then derive typed fact rows and rejects.

Both feeds follow the same shape.  ``classify`` adds the typed and derived
columns plus an ``outcome`` column holding ``'fact'``, ``'dropped'`` (the
feed's own filter, silent) or a reject reason.  ``facts``, ``rejects`` and
``row_counts`` are narrow projections of that one classified frame, so a
caller that needs several of them scans the input once per output and never
shuffles.

The same transforms serve landed readings tables (one column per field) and
lines read from delivered files (``linkkpi.sources.inbox``): the only
difference is whether a NULL field means a short row (readings) or a column
the file does not have (delivered files, where the field count is checked
separately).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkkpi.feeds import RADIO, RF, Feed
from linkkpi.functions import (
    datetime_key,
    measure,
    network_sid,
    radio_far_end_tid,
    radio_keep,
    radio_link,
    radio_port,
    radio_slots,
    radio_tid,
    rf_keep,
    rf_port,
    rf_slot,
)

FACT = "fact"
DROPPED = "dropped"
REJECT_REASONS = ("field_count", "short_row", "bad_time", "bad_measure", "bad_object")


def _any_null(columns: Sequence[str]) -> Column:
    return F.greatest(*[F.col(c).isNull() for c in columns]) if len(columns) > 1 else F.col(columns[0]).isNull()


def classify(
    readings: DataFrame,
    feed: Feed,
    *,
    nulls_are_short_rows: bool = True,
    first_reason: Column | None = None,
) -> DataFrame:
    """Add ``DateTime_Key``, the typed measure, the derived link columns and ``outcome``.

    The outcome is the first that applies: ``first_reason`` (when given and
    not NULL), ``short_row`` (a NULL field, for landed readings), ``dropped``
    (the feed filter), ``bad_time``, ``bad_measure`` and, for radio,
    ``bad_object`` (no Link can be derived); otherwise ``fact``.
    """
    typed = readings.withColumn("DateTime_Key", datetime_key("Time")).withColumn(
        "_measure", measure(feed.measure)
    )
    if feed is RADIO:
        typed = (
            typed.withColumn("Link", radio_link("Object"))
            .withColumn("TID", radio_tid("Object"))
            .withColumn("_far_end", radio_far_end_tid("Object"))
        )
        keep = radio_keep("FailureDescription")
    else:
        keep = rf_keep("FarEndTID")

    outcome = F.when(F.lit(False), F.lit(None))
    if first_reason is not None:
        outcome = outcome.when(first_reason.isNotNull(), first_reason)
    if nulls_are_short_rows:
        outcome = outcome.when(_any_null(feed.reading_columns), F.lit("short_row"))
    outcome = (
        outcome.when(~keep, F.lit(DROPPED))
        .when(F.col("DateTime_Key").isNull(), F.lit("bad_time"))
        .when(F.col("_measure").isNull(), F.lit("bad_measure"))
    )
    if feed is RADIO:
        outcome = outcome.when(F.col("Link").isNull(), F.lit("bad_object"))
    return typed.withColumn("outcome", outcome.otherwise(F.lit(FACT)))


def _blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def facts(classified: DataFrame, feed: Feed, lineage: Sequence[str] = ()) -> DataFrame:
    """Fact rows of a classified frame, in the feed's column order, then ``lineage`` columns.

    Radio gives one row per element of the link's slot list (empty and
    repeated slots kept), numbered by ``slot_pos``; RF gives one row per
    reading.  An empty Slot or Port is stored as NULL so that it never joins.
    """
    kept = classified.filter(F.col("outcome") == FACT)
    sid = network_sid("NeAlias", "NeType").alias("Network_SID")
    measure_col = F.col("_measure").alias(feed.measure)
    if feed is RADIO:
        exploded = kept.select(
            "*",
            F.posexplode(radio_slots("Link")).alias("_slot_idx", "_slot"),
        )
        return exploded.select(
            sid,
            "DateTime_Key",
            "Object",
            "Time",
            "NeAlias",
            "NeType",
            measure_col,
            "FailureDescription",
            "Link",
            "TID",
            F.col("_far_end").alias("FarEndTID"),
            _blank_to_null(F.col("_slot")).alias("Slot"),
            _blank_to_null(radio_port("Link")).alias("Port"),
            *lineage,
            (F.col("_slot_idx") + 1).cast("int").alias("slot_pos"),
        )
    return kept.select(
        sid,
        "DateTime_Key",
        "NodeName",
        "Object",
        "Time",
        "NeAlias",
        "NeType",
        measure_col,
        "FarEndTID",
        _blank_to_null(rf_slot("Object")).alias("Slot"),
        _blank_to_null(rf_port("Object")).alias("Port"),
        *lineage,
    )


def rejects(classified: DataFrame, feed: Feed, lineage: Sequence[str] = ("source_file", "line_no")) -> DataFrame:
    """Quarantine rows: lineage, reason, and the raw Object, Time and measure text."""
    return classified.filter(F.col("outcome").isin(*REJECT_REASONS)).select(
        *lineage,
        F.col("outcome").alias("reason"),
        "Object",
        "Time",
        feed.measure,
    )


def fact_rows_per_reading(feed: Feed) -> Column:
    """How many fact rows a reading with outcome ``fact`` yields."""
    if feed is RADIO:
        return F.size(radio_slots("Link")).cast("bigint")
    return F.lit(1).cast("bigint")


def row_counts(classified: DataFrame, feed: Feed, by: str = "source_file") -> DataFrame:
    """Per ``by`` value: rows read, dropped by the feed filter, rejected, and fact rows written.

    A single aggregation with map-side partial counts; the group key is a
    file, so no key is hot however the elements are distributed.
    """
    outcome = F.col("outcome")
    return classified.groupBy(by).agg(
        F.lit(feed.name).alias("feed"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(outcome == DROPPED, 1)).alias("dropped"),
        F.count(F.when(outcome.isin(*REJECT_REASONS), 1)).alias("rejected"),
        F.coalesce(F.sum(F.when(outcome == FACT, fact_rows_per_reading(feed))), F.lit(0)).cast("bigint").alias("facts"),
    )


def radio_facts(readings: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """The whole radio transform over a landed readings table."""
    return facts(classify(readings, RADIO), RADIO, lineage)


def rf_facts(readings: DataFrame, lineage: Sequence[str] = ()) -> DataFrame:
    """The whole RF transform over a landed readings table."""
    return facts(classify(readings, RF), RF, lineage)


def feed_facts(readings: DataFrame, feed: Feed, lineage: Sequence[str] = ()) -> DataFrame:
    return facts(classify(readings, feed), feed, lineage)


def feed_rejects(readings: DataFrame, feed: Feed) -> DataFrame:
    return rejects(classify(readings, feed), feed)
