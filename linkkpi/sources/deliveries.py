"""Delivery sources: where ``(file_id, file_name, arrived_at, body)`` rows come from.

Two inbox shapes are supported, each in batch and as a stream:

* **Delivery records** -- Parquet files of delivery rows, as a file-drop
  service or message queue sink would write them.  Each record carries its
  own id and arrival time, so a name delivered twice is two records.
* **A drop folder of raw files** -- one ``*.txt`` per delivery.  The file
  name is the delivery's name, the modification time its arrival, and the id
  a stable hash of path and modification time.  A file that is empty gives
  no row (Spark's whole-text reader skips it), and a path rewritten in place
  is not read again by the stream; producers should move finished files in.
  In batch, ``folder_lines`` also takes files larger than a task's memory.

Streams pick files up in modification-time order, take any backlog present
when they start, and keep their progress in the query's checkpoint.
``maxFileAge`` is raised so that late files are never ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkkpi.sources.inbox import DELIVERY_SCHEMA, header_fields, with_status

# Accept files of any age: by default a file stream ignores files older than
# a week before the newest one it has seen.
MAX_FILE_AGE = "36500d"


def delivery_records(spark: SparkSession, path: str) -> DataFrame:
    """Delivery records under ``path``, read as one batch."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(path)


def delivery_record_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivery records under ``path`` (a folder or glob) as a stream."""
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _file_columns() -> list[Column]:
    meta = F.col("_metadata")
    return [
        F.xxhash64(meta.getField("file_path"), meta.getField("file_modification_time")).alias("file_id"),
        meta.getField("file_name").alias("file_name"),
        meta.getField("file_modification_time").cast("timestamp_ntz").alias("arrived_at"),
    ]


def _from_files(files: DataFrame) -> DataFrame:
    return files.select(*_file_columns(), F.col("value").alias("body"))


def inbox_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The raw files of a drop folder, one delivery per file, read as one batch."""
    return _from_files(spark.read.format("text").option("wholetext", "true").load(folder))


def inbox_folder_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw files of a drop folder as a stream of deliveries."""
    reader = spark.readStream.format("text").option("wholetext", "true").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _from_files(reader.load(folder))


def folder_arrivals(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The names of a drop folder's files as a stream, with path and length; no content is read."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select(*_file_columns(), "path", "length")


def folder_lines(spark: SparkSession, folder: str | list[str]) -> tuple[DataFrame, DataFrame]:
    """The raw files of a drop folder, or of a list of paths, read in blocks: a file may exceed any task's memory.

    Returns the deliveries, whose ``body`` is only the header line, and all lines with their
    file's ``feed``, ``status`` and ``header`` fields.  A block's lines are consecutive where it is
    read, so a line's number is its place in the block after the lines of the earlier blocks.
    Both come from one row for each block; the lines meet it in one join.
    """
    lines = spark.read.text(folder).select(
        *_file_columns(),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
    blocks = lines.groupBy("file_id", "file_name", "arrived_at", "block").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("row").alias("first_row"),
        F.min_by(F.when(F.col("block") == 0, F.col("line")), "row").alias("first_line"),
    )
    order = Window.partitionBy("file_id").orderBy("block")
    earlier = F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, -1))
    placed = with_status(
        blocks.withColumn("before", F.coalesce(earlier, F.lit(0))).withColumn(
            "body", F.concat(F.first("first_line").over(order), F.lit("\n"))
        )
    )
    line_no = F.col("row") - F.col("first_row") + F.col("before") + 1
    numbered = lines.select("file_id", "block", "row", "line").join(
        placed.select("file_id", "block", "first_row", "before", "feed", "status", header_fields("body").alias("header")),
        ["file_id", "block"],
    )
    return (
        placed.where("before = 0").select("file_id", "file_name", "arrived_at", "body"),
        numbered.select("file_id", "feed", "status", line_no.cast("int").alias("line_no"), "line", "header"),
    )
