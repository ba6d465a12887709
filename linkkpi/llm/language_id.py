"""Identify a text's language from averaged embeddings of its hashed subwords.

A text's subwords are the one to three letter sequences within its words, word
boundaries included, hashed to buckets.  Its vector is the average of their
embeddings, and a linear softmax over it gives the languages.  Embeddings and
softmax are trained together by stochastic gradient descent in numpy on a bounded
sample of labelled texts.  A part of the sample is kept out of training: it sets the
temperature that makes scores honest probabilities, and the score below which a
text is rejected.

As the model is linear after training, each bucket's embedding is multiplied by the
softmax weights once; predicting is then an average of one small row per subword.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import python_batches, table, text_or_empty

BUCKETS = 1 << 15
NONE = BUCKETS
DIMENSIONS = 16
# The training sample holds about this many texts of each language, whatever the corpus size.
TEXTS_PER_LANGUAGE = 1000
# Share of well labelled texts that rejection may cost.
REJECTED_SHARE = 0.001
UNDETERMINED = "und"
BATCH_CHARS = 1 << 18


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _sequences(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the one, two and three letter sequences at each position, and where each text starts.

    Each text begins with a boundary of its own, so nothing runs from one text
    into the next.  ``NONE`` stands where a sequence would run over a boundary.
    """
    lowered = ["\n" + t.lower() for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    a = np.where(_letters()[codes], codes, np.uint32(0))
    b, c = np.append(a[1:], np.uint32(0)), np.append(a[2:], np.zeros(2, np.uint32))[: len(a)]
    one = a * np.uint32(2654435761)
    two = (one ^ b) * np.uint32(2246822519) + np.uint32(1)
    three = (two ^ c) * np.uint32(3266489917) + np.uint32(2)
    out = np.empty((3, len(a)), dtype=np.uint16)
    is_a, is_b, is_c = a > 0, b > 0, c > 0
    for row, hashed, keep in zip(out, (one, two, three), (is_a, is_a | is_b, is_b & (is_a | is_c))):
        row[:] = np.where(keep, hashed >> np.uint32(17), np.uint32(NONE))
    sizes = np.array([len(t) for t in lowered], dtype=np.int64)
    return out, np.cumsum(sizes) - sizes


def subwords(text: str) -> np.ndarray:
    """Buckets of all subwords of ``text``, repeats included."""
    found = _sequences([text])[0].ravel()
    return found[found != NONE]


@dataclass
class LanguageModel:
    """Trained scores of each bucket for each language, with the calibration."""

    languages: list[str]
    scores: np.ndarray = field(repr=False)
    temperature: float = 1.0
    reject_below: float = 0.0

    def _logits(self, texts: list[str]) -> np.ndarray:
        buckets, starts = _sequences(texts)
        counts = np.add.reduceat((buckets != NONE).sum(axis=0, dtype=np.int32), starts)
        out = np.empty((len(texts), len(self.languages)))
        for i, column in enumerate(self.scores.T):
            of = np.append(column, np.float32(0))
            out[:, i] = np.add.reduceat(of[buckets[0]] + of[buckets[1]] + of[buckets[2]], starts)
        return out / np.maximum(counts, 1)[:, None]

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text; a text without letters is undetermined, with score 0."""
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], dtype=bool)
        if not self.languages or not lettered.any():
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        chances = _softmax(self._logits(texts) / self.temperature)
        best = chances.argmax(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, np.where(lettered, chances[np.arange(len(texts)), best], 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(rows: list[tuple[str, np.ndarray, np.ndarray]], *, epochs: int = 5, rate: float = 0.5, seed: int = 1) -> LanguageModel:
    """A model from (language, buckets, shares of the text's subwords); no rows give a model that knows no language."""
    languages = sorted({r[0] for r in rows})
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    number = {name: i for i, name in enumerate(languages)}
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(rows))
    kept = set(order[: len(rows) // 5].tolist()) if len(rows) >= 50 else set()
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, len(languages)))
    embed_sq, weights_sq = np.full(BUCKETS, 1e-8), np.full(weights.shape, 1e-8)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            if i in kept:
                continue
            name, buckets, shares = rows[i]
            vector = shares @ embed[buckets]
            wrong = _softmax(vector @ weights)
            wrong[number[name]] -= 1
            back, slope = weights @ wrong, np.outer(vector, wrong)
            # steps are scaled by the gradients seen so far, so rare subwords learn as fast as common ones
            embed_sq[buckets] += shares**2 * (back @ back)
            embed[buckets] -= 0.2 * rate * (shares / np.sqrt(embed_sq[buckets]))[:, None] * back
            weights_sq += slope**2
            weights -= rate * slope / np.sqrt(weights_sq)
    model = LanguageModel(languages, (embed @ weights).astype(np.float32))
    checked = [rows[i] for i in (sorted(kept) or range(len(rows)))]
    logits = np.array([shares @ model.scores[buckets] for _, buckets, shares in checked])
    truth = np.array([number[r[0]] for r in checked])
    at = np.arange(len(truth))
    heats = np.geomspace(0.05, 20, 60)
    model.temperature = float(min(heats, key=lambda t: -np.log(_softmax(logits / t)[at, truth] + 1e-12).sum()))
    chances = _softmax(logits / model.temperature)
    right = chances[at, truth][chances.argmax(axis=1) == truth]
    # never above one half: a text with a clear majority language is kept
    model.reject_below = float(min(0.5, np.quantile(right, REJECTED_SHARE))) if len(right) else 0.0
    return model


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for name, text in zip(batch["lang"], batch["text"]):
            buckets, counts = np.unique(subwords(text), return_counts=True)
            if len(buckets):
                out.append((name, buckets.tobytes(), (counts / counts.sum()).astype(np.float32).tobytes()))
        yield pd.DataFrame(out, columns=["lang", "buckets", "shares"])


def learn(labelled: DataFrame, *, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on a sample of ``labelled`` (text, lang) of about ``texts_per_language`` texts for each language.

    Rows without a language or text are not used.  The sample is picked by a
    hash of the text, so reruns agree.  Only its subword counts reach the
    driver: at most ``BUCKETS`` entries a text, however long.
    """
    labelled = python_batches(labelled).select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return train([])
    share = F.lit(0.0)
    for name, size in sorted(sizes.items()):
        share = F.when(F.col("lang") == name, F.lit(min(1.0, texts_per_language / size))).otherwise(share)
    drawn = F.expr("pmod(xxhash64(text), 1000000) / 1000000D") < share
    found = labelled.where(drawn).mapInPandas(_features, "lang string, buckets binary, shares binary").collect()
    rows = [(r[0], np.frombuffer(r[1], np.uint16), np.frombuffer(r[2], np.float32)) for r in found]
    return train(sorted(rows, key=lambda r: (r[0], r[1].tobytes(), r[2].tobytes())))


def _predictor(model: LanguageModel) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names, scores, start = batch.tolist(), [], [], 0
            while start < len(texts):  # a few texts at a time, to bound the arrays
                stop, size = start + 1, len(texts[start])
                while stop < len(texts) and size + len(texts[stop]) <= BATCH_CHARS:
                    size += len(texts[stop])
                    stop += 1
                name, score = model.predict(texts[start:stop])
                names += name
                scores += score.tolist()
                start = stop
            yield pd.DataFrame({"lang_pred": names, "score": np.array(scores, dtype=float)})

    return predict


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` for ``text``; ``und`` with score 0 for null or without letters."""
    return F.pandas_udf(_predictor(model), "lang_pred string, score double")(F.coalesce(text, F.lit("")))


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, and ``rejected``: undetermined, or too unsure by the calibration."""
    rejected = (F.col("lang_pred") == UNDETERMINED) | (F.col("score") < model.reject_below)
    return (
        python_batches(docs).select("doc_id", identify(text_or_empty(), model).alias("found"))
        .select("doc_id", "found.*")
        .withColumn("rejected", rejected)
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in three, by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told; those without letters, or too mixed to tell, are dropped."""
    model = learn(docs)
    found = identify(F.col("text"), model)
    known = docs.withColumn("_found", found)
    sure = (F.col("_found.lang_pred") != UNDETERMINED) & (F.col("_found.score") >= model.reject_below)
    return known.where(sure).drop("_found")


def language_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identified(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")
