"""Shards hold every document once, are even, and keep copies of a text together."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

from linkkpi.llm import sharding


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, shard string, size int")


def test_even_gapless_and_reproducible(spark):
    rng = random.Random(2)
    # made-up texts: many lengths, small groups of copies, and one text that is a third of the corpus
    texts = ["é" * rng.randint(1, 400) + str(i) for i in range(1500)]
    texts += [t for t in texts[:200] for _ in range(2)] + ["same " * 40] * 1000 + [None, "", ""]
    docs = _docs(spark, enumerate(texts))
    rows = sharding.assign_shards(docs).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    shards, groups = defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        shards[r["shard"]].append(r)
        groups[data].add(r["shard"])
    total = sum(r["size"] for r in rows)
    assert sorted(shards) == list(range(8))
    for members in shards.values():
        assert sorted(r["slot"] for r in members) == list(range(len(members)))
        assert abs(sum(r["size"] for r in members) - total / 8) <= 0.02 * total / 8 + 802
    assert {data[:5] for data, found in groups.items() if len(found) > 1} == {b"same "}
    again = sharding.assign_shards(docs.repartition(7)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_odd_tables(spark):
    few = sharding.assign_shards(_docs(spark, [(1, "a"), (1, "a"), (None, None)])).collect()
    assert len(few) == 3 and len({(r["shard"], r["slot"]) for r in few}) == 3
    assert sharding.assign_shards(_docs(spark, [(1, "a")]).limit(0)).count() == 0
