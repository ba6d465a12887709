"""Small files on the cluster's shared file system, through the file system classes that Spark itself uses."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a file, or None if there is no such file."""
    file, system = _path(spark, path)
    if not system.exists(file):
        return None
    stream = system.open(file)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a file in place of the one there; readers see the old text or the new one, never a part.

    The new file is renamed over the old one, which file systems such as HDFS do in one step.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    new, system = _path(spark, f"{path}.{uuid.uuid4().hex[:12]}")
    stream = system.create(new, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    rename = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(new.toUri(), spark._jsc.hadoopConfiguration())
    context.rename(new, hadoop.Path(path), options)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths below ``folder`` that match ``pattern`` (a glob), relative to it."""
    glob, system = _path(spark, f"{folder}/{pattern}")
    depth = pattern.count("/") + 1
    return ["/".join(status.getPath().toString().split("/")[-depth:]) for status in system.globStatus(glob) or []]
