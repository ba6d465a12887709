"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

Each source's documents are laid end to end in a shuffled order and cut into
blocks of equally many words.  The mix is a sequence of slots.  Slot ``t`` takes
the ``t``-th golden-ratio point of the unit interval and finds the source whose
share of the cumulative weights holds that point, so every stretch of the mix,
not just the whole, is close to the target weights.  The ``r``-th slot of a
source takes its ``r``-th block, starting over after the last one.

Only ids, sources and sizes are shuffled, never texts.  Positions in a source
are prefix sums in two levels (buckets of the shuffle hash, then rows within a
bucket), so a source that holds most of the corpus is not sorted in one task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkkpi.llm.common import SPACE, table, word_count
from linkkpi.session import saved

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 128
# Documents per bucket of a source's shuffled order, and slots ranked together.
BUCKET_ROWS, SLOT_RUN = 1024, 8192
# Golden-ratio step on a ring of 2^31 points: odd, so it visits each point once per turn.
RING, GOLDEN_STEP = 2**31, 1327217885


def water_fill(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Share ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    target, free, left = np.zeros(len(sizes)), sizes > 0, float(total)
    while free.any():
        offer = np.where(free, left * weights / weights[free].sum(), 0.0)
        over = free & (offer > most * sizes)
        if not over.any():
            return np.where(free, offer, target)
        target[over] = most * sizes[over]
        left -= target[over].sum()
        free &= ~over
    return target


def source_targets(sized: DataFrame, weights=WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """One row per source: its number, size, document count and target in words.

    Sources are ordered by code point with null last, and take ``weights`` in
    turn.  The list of sources goes through the driver; it is one short row for
    each source, whatever the size of the corpus.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs")).collect()
    rows.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = np.array([r["size"] for r in rows], dtype=float)
    turn = np.resize(np.array(weights, dtype=float), len(rows))
    targets = water_fill(sizes, turn, share * sizes.sum(), most)
    bits = [max(0, int(np.ceil(np.log2(r["docs"] / BUCKET_ROWS)))) for r in rows]
    columns = {
        "source": pa.array([r["source"] for r in rows], pa.string()),
        "source_no": pa.array(range(len(rows)), pa.int32()),
        "source_size": pa.array([r["size"] for r in rows], pa.int64()),
        "target": pa.array(targets, pa.float64()),
        "bits": pa.array(bits, pa.int32()),
    }
    return sized.sparkSession.createDataFrame(pa.table(columns))


def _blocks(sized: DataFrame, sources: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Pieces of documents by (source_no, block): each document's words in each block it reaches."""
    order = F.xxhash64(F.lit(seed), "doc_id")
    placed = (
        sized.where("size > 0")
        .join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("source_no", "doc_id", "size", order.alias("place"), "bits")
        # the leading bits of the hash, so buckets follow each other in the order of the hash
        .withColumn("bucket", F.expr("shiftrightunsigned(shiftrightunsigned(place, 1), 63 - bits)"))
    )
    earlier = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = (
        placed.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    )
    within = (
        Window.partitionBy("source_no", "bucket")
        .orderBy(F.expr("shiftrightunsigned(place, 1)"), "place", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        placed.join(buckets, ["source_no", "bucket"])
        .withColumn("at", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)))
        .withColumn("block", F.explode(F.expr(f"sequence(at div {block_words}, (at + size - 1) div {block_words})")))
        .withColumn("from", F.greatest("at", F.col("block") * block_words))
        .withColumn("to", F.least(F.col("at") + F.col("size"), (F.col("block") + 1) * block_words))
        .select(
            "source_no",
            "block",
            "doc_id",
            (F.col("from") - F.col("at")).alias("start_word"),
            (F.col("to") - F.col("from")).alias("words"),
        )
    )


def _slots(spark: SparkSession, sources: DataFrame, block_words: int, most: int) -> DataFrame:
    """The schedule: (slot, source_no, block) for every slot of the mix."""
    rows = sorted(sources.collect(), key=lambda r: r["source_no"])
    targets = np.array([r["target"] for r in rows], dtype=float)
    if targets.sum() <= 0:
        return spark.createDataFrame([], "slot long, source_no int, block long")
    bounds = np.round(np.cumsum(targets) / targets.sum() * RING).astype(np.int64)
    edges = "array(" + ",".join(f"{b}L" for b in bounds[:-1]) + ")"
    slots = spark.range(int(np.ceil(targets.sum() / block_words))).select(
        F.col("id").alias("slot"),
        F.expr(f"(id % {RING}) * {GOLDEN_STEP} % {RING}").alias("point"),
        F.expr(f"id div {SLOT_RUN}").alias("run"),
    )
    slots = slots.withColumn("source_no", F.expr(f"size(filter({edges}, b -> b <= point))") if len(rows) > 1 else F.lit(0))
    before = Window.partitionBy("source_no").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = (
        slots.groupBy("source_no", "run")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("source_no", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    )
    rank = F.row_number().over(Window.partitionBy("source_no", "run").orderBy("slot")) - 1 + F.col("earlier")
    blocks = F.expr(f"(source_size + {block_words - 1}) div {block_words}")
    return (
        slots.join(runs, ["source_no", "run"])
        .withColumn("rank", rank)
        .join(sources.select("source_no", blocks.alias("blocks")), "source_no")
        .where(F.col("rank") < most * F.col("blocks"))
        .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block"))
    )


def mix(sized: DataFrame, sources: DataFrame, *, block_words: int = BLOCK_WORDS, most: int = MOST_REPEATS, seed: int = 7) -> DataFrame:
    """The mix as pieces of documents: slot, doc_id, start_word, words.

    ``sized`` has doc_id, source and size (in words); ``sources`` comes from
    ``source_targets``.  A source's words come within a few blocks of its
    target.  No block, so no word, is used more than ``most`` times.  The same
    input gives the same mix, whatever its partitioning.  Documents without
    words have no piece; an empty table gives an empty mix.
    """
    slots = _slots(sized.sparkSession, sources, block_words, most)
    pieces = _blocks(sized, sources, block_words, seed)
    return slots.join(pieces, ["source_no", "block"]).select("slot", "doc_id", "start_word", "words")


def with_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of each document; a null text has size 0."""
    return saved(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")


def taken_words(docs: DataFrame) -> DataFrame:
    """Per document, how many of its words the mix takes, repeats counted, and its source's size and target."""
    sized = with_sizes(docs)
    sources = source_targets(sized)
    taken = mix(sized, sources).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return (
        sized.join(sources, sized["source"].eqNullSafe(sources["source"]))
        .select("doc_id", "size", "source_size", "target")
        .join(taken, "doc_id", "left")
        .withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))
    )


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix with its texts: slot, doc_id, source, start_word, words, text.

    A piece's text keeps the white space between its words as it was.  Sorted
    by ``slot``, the rows are the training order.
    """
    sized = with_sizes(docs)
    pieces = (
        mix(sized, source_targets(sized))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("slot", "start_word", "words")).alias("pieces"))
    )
    cut = f"""transform(array(regexp_extract_all(text, '[^{SPACE}]+[{SPACE}]*', 0)), w -> transform(pieces, p ->
        struct(p.slot, p.start_word, p.words, array_join(slice(w, int(p.start_word) + 1, int(p.words)), '') AS text)))[0]"""
    return (
        docs.select("doc_id", "source", "text")
        .join(pieces, "doc_id")
        .select("doc_id", "source", F.explode(F.expr(cut.replace("\\", "\\\\"))).alias("p"))
        .select("p.slot", "doc_id", "source", "p.start_word", "p.words", "p.text")
    )


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document of the landed corpus the mix takes."""
    return taken_words(table(spark, tables_dir, "documents"))
