"""File exports: per-input staging CSVs and JSON-lines KPI records.

The staging CSV of an input file holds its enriched fact rows under the
input's base name with ``.csv`` for ``.txt``.  Its columns are Network_SID,
DateTime_Key (the Time text), the input's own columns in its order minus
the feed's dropped columns (any case), then the derived link columns.  An
input column named like a derived one gets the suffix ``_src``.  Fields are
not quoted and NULL is written as nothing.

Each CSV is written as one text partition ``csv_name=<name>``, in one file unless
it is very long.  Dynamic partition overwrite replaces exactly the CSVs that are
written again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkkpi.feeds import FEEDS, RADIO, Feed
from linkkpi.operators.facts import classify, facts
from linkkpi.operators.running import running_totals
from linkkpi.sources.inbox import data_lines, header_fields, readings_from_lines, with_status

# Lines of a staging CSV that stay in one file.
PART_LINES = 1_000_000

ADDED_LEADING = ("Network_SID", "DateTime_Key")


def _added(feed: Feed) -> tuple[str, ...]:
    return ADDED_LEADING + feed.derived


def _kept_pairs(feed: Feed) -> Column:
    dropped = [c.lower() for c in feed.dropped]
    return F.filter(F.arrays_zip("header", "fields"), lambda z: ~F.lower(z["header"]).isin(*dropped))


def _header_line(feed: Feed) -> Column:
    dropped = [c.lower() for c in feed.dropped]
    added = list(_added(feed))
    kept = F.filter("header", lambda h: ~F.lower(h).isin(*dropped))
    renamed = F.transform(kept, lambda h: F.when(h.isin(*added), F.concat(h, F.lit("_src"))).otherwise(h))
    return F.concat_ws(",", F.lit(",".join(ADDED_LEADING)), F.array_join(renamed, ","), F.lit(",".join(feed.derived)))


def _fact_line(feed: Feed) -> Column:
    kept_values = F.array_join(F.transform(_kept_pairs(feed), lambda z: z["fields"]), ",")
    derived = [F.coalesce(F.col(c), F.lit("")) for c in feed.derived]
    return F.concat_ws(
        ",", F.coalesce(F.col("Network_SID").cast("string"), F.lit("")), F.coalesce(F.col("Time"), F.lit("")), kept_values, *derived
    )


def latest_loaded(deliveries: DataFrame) -> DataFrame:
    """For each file name, its latest delivery that loads (latest arrival, then largest id).

    The choice is an aggregation over names, times and ids (partial before
    the shuffle, so a name delivered many times costs nothing extra); the
    chosen deliveries are then picked by their unique id.
    """
    loaded = with_status(deliveries).filter(F.col("status") == "loaded")
    latest = (
        loaded.groupBy("file_name")
        .agg(F.max(F.struct("arrived_at", "file_id")).alias("_latest"))
        .select(F.col("_latest.file_id").alias("file_id"))
    )
    return loaded.join(latest, "file_id", "left_semi")


def staging_lines(deliveries: DataFrame) -> DataFrame:
    """``(csv_name, line_no, line)`` of every staging CSV the deliveries produce.

    Each line carries its CSV's name from where the file is read.  Lines are numbered by
    running totals over ranges, so a file of any length is numbered by many tasks.
    """
    name = F.regexp_replace("file_name", r"\.txt$", ".csv")
    files = latest_loaded(deliveries).withColumn("csv_name", name)
    out = None
    for feed in FEEDS:
        of_feed = files.filter(F.col("feed") == feed.name)
        classified = classify(
            readings_from_lines(data_lines(of_feed, "csv_name"), feed, "csv_name"),
            feed,
            nulls_are_short_rows=False,
            first_reason=F.col("_line_reason"),
        )
        rows = facts(classified, feed, ("csv_name", "line_no", "header", "fields"))
        slot_pos = F.col("slot_pos") if feed is RADIO else F.lit(1)
        body = rows.select("csv_name", F.col("line_no").alias("src_line"), slot_pos.alias("slot"), _fact_line(feed).alias("line"))
        header = of_feed.select(
            "csv_name", F.lit(0).alias("src_line"), F.lit(0).alias("slot"), header_fields("body").alias("header")
        ).select("csv_name", "src_line", "slot", _header_line(feed).alias("line"))
        part = header.unionByName(body)
        out = part if out is None else out.unionByName(part)
    numbered = running_totals(out.withColumn("one", F.lit(1)), ["src_line", "slot"], {"line_no": "one"}, group="csv_name")
    return numbered.select("csv_name", F.col("line_no").cast("int"), "line")


def write_staging_csv(lines: DataFrame, out_dir: str, part_lines: int = PART_LINES) -> None:
    """Write one CSV per ``csv_name``, in line order, replacing earlier CSVs of the same names.

    A CSV of more than ``part_lines`` lines may be cut into several files, whose names are in the order of the lines.
    """
    cut = F.floor((F.col("line_no") - 1) / part_lines)
    (
        lines.repartitionByRange("csv_name", cut)
        .sortWithinPartitions("csv_name", "line_no")
        .select("csv_name", "line")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("csv_name")
        .text(out_dir)
    )


def read_staging_csv(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read written staging CSVs back as ``(csv_name, line_no, line)``."""
    lines = spark.read.text(out_dir, wholetext=True).select(
        "csv_name",
        F.col("_metadata.file_name").alias("file"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")).alias("at", "line"),
    )
    earlier = Window.partitionBy("csv_name").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = lines.groupBy("csv_name", "file").agg(F.count(F.lit(1)).alias("n"))
    before = files.select("csv_name", "file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return lines.join(before, ["csv_name", "file"]).select(
        "csv_name", (F.col("before") + F.col("at") + 1).cast("int").alias("line_no"), "line"
    )


def write_json_lines(records: DataFrame, out_dir: str, column: str = "record") -> None:
    """Write a column of JSON texts as JSON lines (one object per line)."""
    records.select(column).write.mode("overwrite").text(out_dir)
