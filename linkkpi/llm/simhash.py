"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; each is the majority of that bit over the XXH64
hashes of the text's word shingles.  Two documents are near duplicates if
their fingerprints differ in at most ``max_bits`` bits.

To find them without comparing all pairs, fingerprints are cut into segments, and
each segment has a table of its own.  Two fingerprints within the allowed distance
differ little in at least one segment, so each fingerprint enumerates the small
Hamming ball around each of its segments and looks the members up in that segment's
table.  What it finds there is verified by the distance of the whole fingerprints.

A larger number of segments makes the balls smaller and the tables' lists longer; the
links are the same.  Two segments of 32 bits keep the lists short up to billions of
fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import SPACE, lower_ascii, python_batches, table, text_or_empty
from linkkpi.operators.components import components
from linkkpi.session import saved

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 2
# Hashes whose bits are counted at once, which bounds memory on very long texts.
_CHUNK = 1 << 15


def shingle_hashes(text: Column, words: int) -> Column:
    """XXH64 (seed 42) of each ``words``-word shingle, repeats included; fewer words make one shingle."""
    split = F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")

    def of(w: Column) -> Column:
        many = F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1))),
            lambda i: F.xxhash64(F.array_join(F.slice(w, i, words), " ")),
        )
        return F.when(F.size(w) > 0, many).otherwise(F.array().cast("array<long>"))

    return F.transform(F.array(split), of)[0]


def majority_bits(hashes: np.ndarray) -> int:
    """The 64 bits that are set in over half of ``hashes``, as a signed number; 0 without hashes."""
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = np.ascontiguousarray(hashes[at : at + _CHUNK], dtype="<i8")
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("hashes")
        hashes, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        prints = [majority_bits(hashes[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(prints, pa.int64())})


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (as a signed 64-bit number); null and wordless texts have fingerprint 0."""
    hashes = shingle_hashes(lower_ascii(text_or_empty()), shingle_words)
    rows = python_batches(docs.select(F.col("doc_id").cast("long"), hashes.alias("hashes")))
    return rows.mapInArrow(_fold, "doc_id long, fingerprint long")


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, list[int]]]:
    """For each segment to look up, the bits it covers and the ball to enumerate, as bits to flip.

    With ``max_bits = radius * segments + rest``, fingerprints that differ by more than
    ``radius`` in each of the first ``rest + 1`` segments and by ``radius`` or more in
    each of the others are further apart than ``max_bits``.  So the others need a ball
    of ``radius - 1`` only, and none if that is negative.  Numbers are signed.
    """
    radius, rest = divmod(max_bits, segments)
    balls = []
    for s in range(segments):
        bits = [_signed(1 << b) for b in range(64 * s // segments, 64 * (s + 1) // segments)]
        reach = radius if s <= rest else radius - 1
        if reach >= 0:
            balls.append((sum(bits), [sum(flips) for n in range(reach + 1) for flips in combinations(bits, n)]))
    return balls


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS) -> DataFrame:
    """Links (a, b) between the ids of all fingerprints at most ``max_bits`` apart, each with a < b.

    ``prints`` has a distinct fingerprint and an id in each row.  A fingerprint has
    a limited number of others within the distance, however large its group is, so
    the links grow with the fingerprints and not with their square.
    """
    if not 0 <= max_bits < 64 or not 1 <= segments <= 64:
        raise ValueError("max_bits must be from 0 to 63, and segments from 1 to 64")
    balls = segment_balls(max_bits, segments)
    # a row becomes many lookups, so the rows are spread over all tasks first
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.select("fingerprint", "id").repartition(tasks, "fingerprint")

    def entries(looks_up: bool) -> Column:
        part = F.col("fingerprint").bitwiseAND
        return F.inline(
            F.array(
                *(
                    F.struct(F.lit(s).alias("segment"), part(F.lit(covers)).bitwiseXOR(F.lit(flips)).alias("value"))
                    for s, (covers, ball) in enumerate(balls)
                    for flips in (ball if looks_up else [0])
                )
            )
        )

    tables = prints.select(F.col("fingerprint").alias("other"), F.col("id").alias("b"), entries(looks_up=False))
    lookups = prints.select("fingerprint", F.col("id").alias("a"), entries(looks_up=True))
    near = F.expr(f"a < b AND bit_count(fingerprint ^ other) <= {max_bits}")
    matches = lookups.join(tables, ["segment", "value"]).where(near)
    return matches.select("a", "b").distinct()


def near_duplicates(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per document its fingerprint and ``component_id``, the smallest doc_id of its group of near duplicates.

    Groups are connected: a document belongs to a group if a chain of near
    duplicates leads there.  Documents without words share fingerprint 0, and
    so one group.  Copies share a fingerprint, which is indexed once.
    """
    hashed = saved(fingerprints(docs, shingle_words), "fingerprints")
    distinct = saved(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(near_links(distinct, max_bits))
    named = distinct.join(groups, distinct["id"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return hashed.join(named, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group of near duplicates."""
    # stored first, so that Spark knows their size before it joins them with the texts
    dropped = saved(near_duplicates(docs).where("doc_id != component_id").select("doc_id"), "near-duplicates")
    return docs.join(dropped, "doc_id", "left_anti")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near duplicates in the landed corpus."""
    return near_duplicates(table(spark, tables_dir, "documents"))
