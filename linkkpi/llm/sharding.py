"""Cut a corpus into shards of nearly equal size in bytes, copies of a text together.

Documents are laid end to end, ordered by a hash of their text and then by id.  The
running total of their sizes says where each one lies, and equal cuts of the whole
length give contiguous shards.  The order mixes sources and lengths, and copies of a
text lie side by side.  If a cut falls within such a group, the whole group goes to the
side that holds its middle, unless it is too large to be moved without making the
shards uneven.

Only ids, sizes and hashes are shuffled, never texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import table, text_or_empty
from linkkpi.operators.running import running_totals
from linkkpi.session import saved

SHARDS = 8
# Largest group of equal texts that a cut goes around, as a share of a shard.
WHOLE_GROUP = 0.02


def assign_shards(docs: DataFrame, *, shards: int = SHARDS, whole_group: float = WHOLE_GROUP) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0).

    A document's size is its text in UTF-8 plus one byte for its end; a null text
    is like an empty one.  Shards differ in size by at most ``whole_group`` of a
    shard and one document.  With fewer documents than shards, some shards stay
    empty.  Every row gets a slot, rows with the same or no ``doc_id`` too.  The same
    rows give the same shards, whatever their partitioning.
    """
    text = text_or_empty()
    sizes = docs.select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        F.lit(1).alias("row"),
    )
    order = ["text_hash", "doc_id", "text_crc32", "size"]
    placed = saved(running_totals(saved(sizes, "sizes"), order, {"end": "size", "place": "row"}), "places")
    total = placed.agg(F.max("end")).first()[0] or 1

    def holding(twice_at: Column) -> Column:
        """The shard that holds a point, given as twice its distance from the start."""
        return F.floor(twice_at * shards / (2 * total)).cast("int")

    start = F.col("end") - F.col("size")
    # the documents that a cut goes through or touches: at most two for each cut
    at_cuts = placed.where(holding(2 * start) != holding(2 * F.col("end"))).select("text_hash").distinct()
    groups = (
        placed.join(F.broadcast(at_cuts), "text_hash", "left_semi")
        .groupBy("text_hash")
        .agg(F.min(start).alias("first"), F.max("end").alias("last"))
        .where((F.col("last") - F.col("first")) * shards <= whole_group * total)
        .select("text_hash", holding(F.col("first") + F.col("last")).alias("whole"))
    )
    dealt = placed.join(F.broadcast(groups), "text_hash", "left").withColumn(
        "shard", F.coalesce("whole", holding(start + F.col("end")))
    )
    firsts = dealt.groupBy("shard").agg(F.min("place").alias("first"))
    return dealt.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot")
    )


def sharding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed corpus in shards of equal bytes; ``grown_shard`` is null, as another shard would move all cuts."""
    return assign_shards(table(spark, tables_dir, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
