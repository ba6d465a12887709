"""Audit of repeated deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def repeat_files(deliveries: DataFrame) -> DataFrame:
    """Every delivery whose file name was delivered before, whatever its feed or status.

    Deliveries of a name are ordered by arrival, then id.  ``copy_no`` is the
    1-based position in that order (so at least 2 here), ``first_file_id``
    the earliest delivery and ``same_body`` whether the body equals the
    earliest one's, compared by SHA-256 digest.  The digest is taken where
    the files are read, so the window sorts only ids, times and digests and
    no body crosses the network.
    """
    order = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    narrow = deliveries.select("file_id", "file_name", "arrived_at", F.sha2("body", 256).alias("_digest"))
    return (
        narrow.select(
            "file_id",
            "file_name",
            F.first("file_id").over(order).alias("first_file_id"),
            F.row_number().over(order).cast("int").alias("copy_no"),
            (F.col("_digest") == F.first("_digest").over(order)).alias("same_body"),
        )
        .filter(F.col("copy_no") > 1)
    )
