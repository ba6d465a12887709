"""Prepare a text corpus for training: five stages, each reading all that the one before it kept.

1. Language identification drops documents whose language can't be told.
2. Near-duplicate detection keeps one document of each group.
3. Decontamination drops documents that hold a benchmark item.
4. Personal data in the texts is replaced by its kind.
5. The sources are mixed to their target weights, in training order.

``run`` applies them to the landed documents.  Each stage's result is written to the
cluster's shared folder and read from there by the next one, so a lost executor costs
at most a stage's own work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm import decontamination, language_id, mixing, personal_data, simhash
from linkkpi.llm.common import table
from linkkpi.session import saved


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is told with enough certainty."""
    return language_id.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    return simhash.without_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a copy of an item of the landed benchmark."""
    return decontamination.without_copies(docs, table(spark, tables_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data in their texts replaced; their lengths are those of the new texts."""
    text = personal_data.redacted(F.col("text"), personal_data.learn(docs))
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their texts; sorted by ``slot``, they are the training order."""
    return mixing.mixed_texts(docs)


STAGES = [
    ("language identification", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed documents after all stages."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
