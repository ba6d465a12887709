"""Delivered feed files: routing, header validation, and line/field scanning.

A delivery is one file dropped into the inbox, as a row
``(file_id, file_name, arrived_at, body)``.  ``linkkpi.sources.deliveries``
builds such rows from a folder of files or from delivery records, in batch or
as a stream; everything here is a per-row column transform, so it runs the
same way in both.

Files are comma-separated text with a header line and no quoting.  Columns
are located by each file's own header (exact case, first match wins), which
is resolved once per file before its lines are exploded.  A delivery row holds a
whole file, so each must fit in one task's memory; ``deliveries.folder_lines`` reads
larger files line by line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkkpi.feeds import FEEDS, RADIO, RF, Feed

DELIVERY_SCHEMA = "file_id bigint, file_name string, arrived_at timestamp_ntz, body string"

BYTE_ORDER_MARK = "\ufeff"
# Lines end at CRLF, CR or LF; CRLF is tried first so it counts as one terminator.
LINE_BREAK = "\r\n|\r|\n"


def feed_of(file_name: Column | str = "file_name") -> Column:
    """'radio' or 'rf' by case-sensitive name prefix and a '.txt' ending; NULL otherwise."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    choice = F.when(F.lit(False), F.lit(None))
    for feed in FEEDS:
        choice = choice.when(name.startswith(feed.prefix) & name.endswith(".txt"), F.lit(feed.name))
    return choice.otherwise(F.lit(None).cast("string"))


def body_lines(body: Column | str = "body") -> Column:
    """Lines of a body after one leading byte-order mark is dropped; empty lines included."""
    body = F.col(body) if isinstance(body, str) else body
    return F.split(F.regexp_replace(body, "^" + BYTE_ORDER_MARK, ""), LINE_BREAK)


# The first line of a body: after an optional byte-order mark, up to the first CR or LF.
FIRST_LINE = "^" + BYTE_ORDER_MARK + "?([^\r\n]*)"


def header_fields(body: Column | str = "body") -> Column:
    """The header line of a body split on every ','.

    The first line is cut off before it is matched, as a pattern would first copy the whole body.
    """
    body = F.col(body) if isinstance(body, str) else body
    first = F.substring_index(F.substring_index(body, "\n", 1), "\r", 1)
    return F.split(F.regexp_extract(first, FIRST_LINE, 1), ",")


def _required(feed_col: Column) -> Column:
    return F.when(feed_col == RADIO.name, F.array(*[F.lit(c) for c in RADIO.required])).otherwise(
        F.array(*[F.lit(c) for c in RF.required])
    )


def missing_columns(header: Column, feed_col: Column) -> Column:
    """Required names of the feed absent from the header, in declaration order."""
    return F.array_except(_required(feed_col), header)  # a lambda would find the header anew for each name


def route(deliveries: DataFrame) -> DataFrame:
    """Every delivery with its feed (NULL for a file that belongs to no feed)."""
    return deliveries.select("file_id", "file_name", feed_of("file_name").alias("feed"))


def validate(deliveries: DataFrame) -> DataFrame:
    """Routed, non-empty deliveries with the required columns their header lacks."""
    routed = deliveries.withColumn("feed", feed_of("file_name")).filter(
        F.col("feed").isNotNull() & (F.col("body") != "")
    )
    missing = missing_columns(header_fields("body"), F.col("feed"))
    return routed.select("file_id", "feed", missing.alias("missing")).withColumn(
        "accepted", F.size("missing") == 0
    )


def with_status(deliveries: DataFrame) -> DataFrame:
    """Deliveries with ``feed``, ``missing`` and ``status``: ignored, empty, rejected or loaded."""
    feed = feed_of("file_name")
    with_feed = deliveries.withColumn("feed", feed)
    missing = F.when(
        F.col("feed").isNotNull() & (F.col("body") != ""),
        missing_columns(header_fields("body"), F.col("feed")),
    )
    status = (
        F.when(F.col("feed").isNull(), F.lit("ignored"))
        .when(F.col("body") == "", F.lit("empty"))
        .when(F.size("missing") > 0, F.lit("rejected"))
        .otherwise(F.lit("loaded"))
    )
    return with_feed.withColumn("missing", missing).withColumn("status", status)


def accepted(deliveries: DataFrame, feed: Feed | None = None) -> DataFrame:
    """Deliveries whose feed accepts their header, optionally of one feed only."""
    loaded = with_status(deliveries).filter(F.col("status") == "loaded")
    if feed is not None:
        loaded = loaded.filter(F.col("feed") == feed.name)
    return loaded


def data_lines(files: DataFrame, *carried: str) -> DataFrame:
    """Non-empty data lines of the given files with the file's header fields and its columns ``carried``.

    The header and the line array are computed once per file, in a
    projection below the explode; the body itself is not carried into the
    exploded rows.  ``line_no`` counts every line from 1 (the header), empty ones
    included.
    """
    per_file = files.select(
        "file_id",
        "feed",
        *carried,
        header_fields("body").alias("header"),
        body_lines("body").alias("_lines"),
    ).select("file_id", "feed", *carried, "header", F.posexplode("_lines").alias("_idx", "line"))
    return with_fields(
        per_file.select("file_id", "feed", *carried, (F.col("_idx") + 1).cast("int").alias("line_no"), "line", "header")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """The non-empty data lines among ``lines`` with their ``fields``."""
    return lines.where("line_no > 1 AND line != ''").withColumn("fields", F.split("line", ","))


def scan(deliveries: DataFrame) -> DataFrame:
    """One row per field of every data line of every accepted file, named by the file's header."""
    lines = data_lines(accepted(deliveries))
    return lines.select(
        "file_id",
        "line_no",
        F.posexplode("fields").alias("_pos", "value"),
        "header",
    ).select(
        "file_id",
        "line_no",
        (F.col("_pos") + 1).cast("int").alias("column_pos"),
        F.get(F.col("header"), F.col("_pos")).alias("column_name"),
        "value",
    )


def _lookup_header(header: Column, feed: Feed) -> Column:
    """The header as used for lookups; the RF feed reads 'POSITION' as 'Position'."""
    if feed is RF:
        return F.transform(header, lambda h: F.when(h == "POSITION", F.lit("Position")).otherwise(h))
    return header


def readings_from_lines(lines: DataFrame, feed: Feed, *carried: str) -> DataFrame:
    """Data lines shaped like a landed readings table of ``feed``.

    Each reading column takes the field at the first header position holding
    its name, NULL when the header lacks it.  ``field_count`` is the reject
    reason for a line whose field count differs from its header's.
    """
    header = _lookup_header(F.col("header"), feed)
    columns = [
        F.get(F.col("fields"), F.array_position(header, name).cast("int") - 1).alias(name)
        for name in feed.reading_columns
    ]
    return lines.select(
        "file_id",
        *carried,
        "line_no",
        "line",
        "header",
        "fields",
        *columns,
        F.when(F.size("fields") != F.size("header"), F.lit("field_count")).alias("_line_reason"),
    )
