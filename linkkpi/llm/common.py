"""Helpers shared by the corpus operators: tables, words, and batches for Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ASCII white space as a Java and Python character class body.
SPACE = r"\x20\x09-\x0D"
# Most bytes sent to a Python worker at once; a single longer row is sent alone.
BATCH_BYTES = 4 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def python_batches(df: DataFrame) -> DataFrame:
    """``df``, with the session's Arrow batches limited to BATCH_BYTES.

    Texts vary widely in length, so a number of rows doesn't bound the memory of
    a Python worker; a number of bytes does.  Operators call this on what they
    hand to Python.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and everything else unchanged."""
    return F.translate(text, UPPER, LOWER)
