"""The mix keeps its targets, repeats no word too often, and joins back to whole texts."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from linkkpi.llm import mixing


def _docs(spark):
    rng = np.random.default_rng(6)
    rows = [(i, "s0" if i % 3 else f"s{i % 7}", " \n".join(["Wörd"] * int(rng.integers(0, 900)))) for i in range(600)]
    rows += [(1000, None, "a " * 30000), (1001, None, None), (1002, "empty", "")]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")


def test_targets_and_repeats(spark):
    docs = _docs(spark)
    rows = mixing.taken_words(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    taken, facts = defaultdict(int), {}
    for r in rows:
        taken[source[r["doc_id"]]] += r["taken"]
        facts[source[r["doc_id"]]] = (r["source_size"], r["target"])
    for name, (size, target) in facts.items():
        assert target <= 2 * size and abs(taken[name] - target) <= 4 * mixing.BLOCK_WORDS
    assert abs(sum(t for _, t in facts.values()) - 1.5 * sum(s for s, _ in facts.values())) < 1
    again = mixing.taken_words(docs.repartition(5)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_pieces_hold_their_texts(spark):
    docs = _docs(spark)
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    for r in mixing.mixed_texts(docs).collect():
        assert len(r["text"].split()) == r["words"] and r["text"] in texts[r["doc_id"]]


def test_excess_goes_to_the_others():
    target = mixing.water_fill(np.array([10.0, 100.0, 100.0]), np.array([5.0, 2.0, 1.0]), 300.0, 2)
    assert np.allclose(target, [20, 560 / 3, 280 / 3])
    assert mixing.water_fill(np.zeros(2), np.ones(2), 0.0, 2).tolist() == [0, 0]


def test_empty_table(spark):
    assert mixing.taken_words(_docs(spark).limit(0)).count() == 0
