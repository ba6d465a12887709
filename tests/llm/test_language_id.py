"""Held-out accuracy, rejection, and odd rows of language identification."""

from __future__ import annotations

import numpy as np

from linkkpi.llm import language_id as li


def _docs(spark, n=400):
    rng = np.random.default_rng(8)
    # made-up languages with syllables of their own
    parts = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ei", "ung"], "cc": ["été", "oi", "eau"]}
    rows = []
    for i in range(n):
        lang = ("aa", "bb", "cc")[i % 3]
        words = ["".join(rng.choice(parts[lang], 3)) for _ in range(int(rng.integers(3, 60)))]
        rows.append((i, " ".join(words), lang, 0.5))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")


def test_held_out_accuracy(spark):
    docs = _docs(spark)
    model = li.learn(docs.where("doc_id % 4 != 0"))
    truth = {r["doc_id"]: r["lang"] for r in docs.collect()}
    held = li.identified(docs.where("doc_id % 4 = 0"), model).collect()
    assert np.mean([r["lang_pred"] == truth[r["doc_id"]] for r in held]) >= 0.98
    assert all(0 <= r["score"] <= 1 for r in held)


def test_odd_rows(spark):
    docs = _docs(spark)
    odd = spark.createDataFrame([(1, None, "aa", 0.0), (2, "", None, 0.0), (3, "12 %%", "aa", 0.0), (4, "kato " * 40000, None, 0.0), (4, "K", None, 0.0)], docs.schema)
    model = li.learn(docs.union(odd))
    rows = sorted(li.identified(odd, model).collect())
    assert [r["lang_pred"] for r in rows[:3]] == ["und"] * 3 and all(r["rejected"] for r in rows[:3])
    assert any(r["lang_pred"] == "aa" and not r["rejected"] for r in rows[3:])
    kept = li.keep_identified(docs.union(odd))
    assert kept.columns == docs.columns and kept.where("text IS NULL OR text = ''").count() == 0
    unlearned = li.learn(docs.limit(0))
    assert {r["lang_pred"] for r in li.identified(odd, unlearned).collect()} == {"und"}


def test_a_text_is_scored_alone():
    texts = ["kato mika", "eau oi", "", "tomi"]
    model = li.LanguageModel(["x", "y"], np.random.default_rng(1).normal(size=(li.BUCKETS, 2)).astype(np.float32))
    together = model.predict(texts)[1]
    assert np.allclose(together, [model.predict([t])[1][0] for t in texts], atol=1e-5)
