"""Paragraph digests: an edit anywhere in a long text changes the parts it touches, and no others."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkkpi.llm import text_sketch as ts


def test_edits_in_long_texts_stay_local(spark):
    rng = np.random.default_rng(4)
    # made-up texts of one line each: sentences, and words without any mark
    words = ["".join(rng.choice(list("abcdefgh"), rng.integers(2, 12))) for _ in range(3000)]
    sentences = " ".join(" ".join(words[i : i + 10]) + "." for i in range(0, 3000, 10))
    texts = []
    for text in (sentences, " ".join(words)):
        half = text.index(" ", len(text) // 2)
        texts += [text, "new " + text, text[:half] + text[half:].translate(str.maketrans("abcdefgh", "stuvwxyz"))]
    table = spark.createDataFrame(list(enumerate(texts)), "i long, text string")
    sets = [set(r[1]) for r in sorted(table.select("i", ts.paragraph_digests(F.col("text"))).collect())]
    for whole, inserted, replaced in (sets[:3], sets[3:]):
        assert len(whole) >= 100
        assert len(whole - inserted) <= 2
        assert 0.4 < len(whole & replaced) / len(whole) < 0.6


def test_likeness_equals_set_arithmetic(spark):
    def lines(*numbers):
        return "\n".join(f"line {n}" for n in numbers)

    # made-up pairs of versions: equal, empty, one edit, nothing in common, and more edits than a fingerprint holds
    pairs = [
        (lines(*range(40)), lines(*range(40))),
        ("", ""),
        ("", "x"),
        ("...", "..."),
        (lines(*range(40)), lines(*range(1, 40))),
        (lines(*range(40)), lines(*range(50, 90))),
        (lines(*range(3000)), lines(*range(0, 6000, 2))),
        (lines(*range(40)), lines(*range(40))),
    ]
    digests = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select(
        "i", ts.paragraph_digests(F.col("a")).alias("old"), ts.paragraph_digests(F.col("b")).alias("new")
    )
    sketched = digests.withColumn("old_sketch", ts.sketch("old")).withColumn("new_sketch", ts.sketch("new"))
    got = {r["i"]: r["near"] for r in ts.likeness(sketched, "i").collect()}
    sets = {r["i"]: (set(r["old"]), set(r["new"])) for r in digests.collect()}
    assert got == {i: pytest.approx(len(a & b) / len(a | b) if a | b else 1.0) for i, (a, b) in sets.items()}
    assert [round(got[i], 3) for i in (0, 1, 2, 5)] == [1, 1, 0, 0]

    texts = [(r["a"], r["b"]) for r in sketched.select(*(ts.as_text(F.col(c)).alias(n) for c, n in (("old_sketch", "a"), ("new_sketch", "b")))).collect()]
    assert all(len(t) == 18 * 3 * ts.CELLS for pair in texts for t in pair)
    assert sum(a == b for a, b in texts) == 4
    assert ts.likeness(sketched.limit(0), "i").count() == 0
