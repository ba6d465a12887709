"""The language model: its gradient, complete-document scores, held-out gain over word counts, and odd rows."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from linkkpi.llm import recurrent_lm as lm


def _vocabulary(texts):
    counts = Counter(w for t in texts for w in [*t.encode().lower().split(), b""])
    top = sorted(counts.items(), key=lambda x: (-x[1], x[0]))
    return lm.Vocabulary([w for w, _ in top], np.array([n for _, n in top], float), sum(counts.values()), len(counts))


def test_gradient_equals_differences():
    vocabulary = _vocabulary(["a b c a b", "b c d"])
    model = lm.RecurrentModel(vocabulary)
    rng = np.random.default_rng(0)
    for name in model.SHAPES:
        getattr(model, name)[...] += rng.normal(0, 0.3, getattr(model, name).shape)
    _, symbols, first, token, live, _ = next(lm._windows([vocabulary.encode(t)[0] for t in ("a b c d a", "c b")], vocabulary))
    state = np.zeros((symbols.shape[1], lm.STATE), np.float32)

    def loss():
        states = model._run(symbols, first, state)
        return -model.log_chances(states[live], token[live]).mean()

    slope, _ = model.slopes(symbols, first, token, live, state)
    for at in np.argsort(-np.abs(slope))[:40:4]:
        kept = model.weights[at]
        model.weights[at] = kept + 0.01
        up = loss()
        model.weights[at] = kept - 0.01
        down = loss()
        model.weights[at] = kept
        assert math.isclose((up - down) / 0.02, slope[at], rel_tol=0.05, abs_tol=2e-3)


def test_every_token_is_learned_from(monkeypatch):
    texts = ["a b c " * 200, "c a", "b " * 37]
    vocabulary = _vocabulary(texts)
    learned, slopes = [], lm.RecurrentModel.slopes

    def counted(self, symbols, starts, ids, live, state):
        learned.append(int(live.sum()))
        return slopes(self, symbols, starts, ids, live, state)

    monkeypatch.setattr(lm.RecurrentModel, "slopes", counted)
    encoded = [vocabulary.encode(t)[0] for t in texts]
    model = lm.RecurrentModel(vocabulary)
    lm.train_on(model, encoded, np.full_like(model.weights, 1e-6))
    assert sum(learned) == sum(map(len, encoded))


def test_scores_do_not_depend_on_what_runs_beside_a_text():
    texts = ["a b c " * 200, "c a", "b " * 37, ""]
    vocabulary = _vocabulary(texts)
    encoded = [vocabulary.encode(t)[0] for t in texts]
    model = lm.RecurrentModel(vocabulary)
    model.classes[...] = np.random.default_rng(1).normal(0, 0.5, model.classes.shape)
    alone = [lm.score(model, [t])[0] for t in encoded]
    assert np.allclose(lm.score(model, encoded), alone, rtol=1e-4)


def test_held_out_gain_and_base_score(spark):
    rng = np.random.default_rng(2)
    # made-up texts in two "languages" with words of their own, which counts alone can't tell apart
    docs = [(i, " ".join(f"{'xy'[i % 2]}{rng.integers(20)}" for _ in range(120))) for i in range(400)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = lm.score_documents(table, F.col("doc_id") % 10 < 2).collect()
    held = [r for r in rows if r["held_out"]]
    assert len(rows) == 400 and len(held) == 80
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held) + 80 * 120 * 0.1
    counts = Counter(w for i, t in docs if i % 10 >= 2 for w in [*t.split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    for r in rows[:20]:
        words = [*docs[r["doc_id"]][1].split(), ""]
        want = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert math.isclose(r["base_score"], want, rel_tol=1e-9)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (121, sum(counts[w] > 0 for w in words), total)


def test_odd_rows(spark):
    rows = [(1, None, 5), (2, "", 5), (3, "New " + "w" * 5000, 5), (3, "New", 5), (4, "a a b", 5)]
    table = spark.createDataFrame(rows, "doc_id long, text string, n long")
    got = {(r["doc_id"], r["n_tokens"], r["n_known"]) for r in lm.score_documents(table, F.col("doc_id") == 3).collect()}
    assert got >= {(1, 1, 1), (2, 1, 1), (4, 4, 4)}
    assert lm.score_documents(table.limit(0), F.lit(False)).count() == 0
    unlearned = lm.score_documents(table.where("doc_id = 4"), F.lit(True)).first()
    assert unlearned["base_score"] == 0 and unlearned["n_known"] == 0
