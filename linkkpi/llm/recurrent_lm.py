"""Score documents with a gated recurrent language model, trained and run in numpy.

The model reads a document word by word and gives each next word a probability.
Its output is factored: first the word's class, then the word within the class.
The most frequent words share small classes, where the state also decides
within the class.  Rarer words have classes by frequency, where the share of the
counts decides.  All words outside a bounded list form the last class; their
counts are joined by Spark, as their number grows with the corpus.

Training takes all training texts once, in a few rounds.  In each round every task
starts from the same weights and learns from its own share of the texts, by truncated
backpropagation; Spark then averages the weights.  When scoring, documents run side
by side through windows of fixed length, and the state is carried from window to
window, so each score covers its complete document.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import SPACE, lower_ascii, python_batches, table, text_or_empty
from linkkpi.session import saved

# Words that workers hold in memory; longer ones than LONGEST_WORD bytes are not among them.
HEAD_WORDS, LONGEST_WORD = 1 << 15, 64
# Words scored by the state, in classes of equal size.
NEAR_WORDS, CLASS_WORDS = 512, 32
STATE, WINDOW, ROUNDS = 16, 16, 3
RATE = 0.1
# Training cuts sequences here; scoring never does.
TRAIN_WORDS = 512
BATCH_TOKENS = 1 << 20
MOST_LANES = 1024
SMOOTH = 0.1
END = b""


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and totals over all words, from the training texts."""

    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int

    def __post_init__(self) -> None:
        size = len(self.words)
        self.number = {w: i for i, w in enumerate(self.words)}
        at = np.arange(size + 1)
        near = NEAR_WORDS // CLASS_WORDS
        bands = near + np.log2(np.maximum(at, NEAR_WORDS) / NEAR_WORDS).astype(np.int64)
        self.classes = near + int(np.log2(max(HEAD_WORDS // NEAR_WORDS, 1))) + 2
        self.class_of = np.where(at < NEAR_WORDS, at // CLASS_WORDS, bands)
        self.class_of[size] = self.classes - 1
        # what the model reads: frequent words themselves, the others by their class; then the start of a text
        self.symbol = np.where((at < NEAR_WORDS) & (at < size), at, NEAR_WORDS + self.class_of - near)
        self.symbols = NEAR_WORDS + self.classes - near + 1
        smoothed = np.append(self.counts + SMOOTH, 0.0)
        smoothed[size] = self.rest = self.tokens - self.counts.sum() + SMOOTH * (self.distinct - size + 1)
        self.mass = np.bincount(self.class_of, smoothed, minlength=self.classes) + 1e-9
        # within frequency classes; a word outside the list gets its own count's logarithm later
        self.within = np.log10(smoothed / self.mass[self.class_of])
        self.within[size] = -np.log10(self.rest)
        self.within[:NEAR_WORDS][at[:NEAR_WORDS] < size] = 0.0
        total = self.tokens + SMOOTH * (self.distinct + 1)
        self.base = np.append(np.log10((self.counts + SMOOTH) / total), -np.log10(total))
        self.known = np.append(self.counts > 0, False)

    def encode(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Numbers of a text's tokens with the end, and the words that are not on the list."""
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        words.append(END)
        size = len(self.words)
        ids = np.fromiter(map(self.number.get, words, repeat(size)), dtype=np.int32, count=len(words))
        return ids, [words[i] for i in np.flatnonzero(ids == size)]


def _lanes(sizes: list[int], count: int) -> list[list[int]]:
    """Sequences dealt out over lanes of about equal length, longest lane first."""
    lanes: list[list[int]] = [[] for _ in range(count)]
    heap = [(0, i) for i in range(count)]
    for n in sorted(range(len(sizes)), key=lambda n: -sizes[n]):
        load, lane = heapq.heappop(heap)
        lanes[lane].append(n)
        heapq.heappush(heap, (load + sizes[n], lane))
    return sorted(filter(None, lanes), key=lambda lane: -sum(sizes[n] for n in lane))


class RecurrentModel:
    """A gated recurrent unit with a class-factored softmax."""

    SHAPES = ("read", "turn", "classes", "class_bias", "near", "near_bias")

    def __init__(self, vocabulary: Vocabulary, weights: np.ndarray | None = None, seed: int = 3):
        v, near = vocabulary, NEAR_WORDS // CLASS_WORDS
        self.vocabulary = v
        shapes = [(v.symbols, 3 * STATE), (STATE, 3 * STATE), (STATE, v.classes), (v.classes,), (near, CLASS_WORDS, STATE), (near, CLASS_WORDS)]
        if weights is None:
            rng = np.random.default_rng(seed)
            counts = np.full(NEAR_WORDS, 1e-6)
            counts[: min(len(v.words), NEAR_WORDS)] = v.counts[:NEAR_WORDS] + SMOOTH
            parts = [rng.normal(0, 0.3, shapes[0]), rng.normal(0, 0.25, shapes[1]), np.zeros(shapes[2]), np.log(v.mass), np.zeros(shapes[4]), np.log(counts)]
            weights = np.concatenate([p.ravel() for p in parts])
        self.weights = weights.astype(np.float32)
        ends = np.cumsum([int(np.prod(s)) for s in shapes])
        for name, shape, end in zip(self.SHAPES, shapes, ends):
            setattr(self, name, self.weights[end - int(np.prod(shape)) : end].reshape(shape))

    def _run(self, symbols: np.ndarray, starts: np.ndarray, state: np.ndarray, inner: dict | None = None) -> np.ndarray:
        """States after each step of a window (steps by lanes); ``starts`` marks where a new text resets the state.

        ``inner`` takes what the gradient needs of each step.
        """
        out = np.empty((*symbols.shape, STATE), np.float32)
        read, half = self.read[symbols], np.float32(0.5)
        reset_at = starts.any(axis=1)
        for t in range(len(symbols)):
            if reset_at[t]:
                state = np.where(starts[t][:, None], np.float32(0), state)
            turned = state @ self.turn
            gates = read[t, :, : 2 * STATE] + turned[:, : 2 * STATE]
            gates *= half
            np.tanh(gates, out=gates)
            gates += 1
            gates *= half
            gate, reset, back = gates[:, :STATE], gates[:, STATE:], turned[:, 2 * STATE :]
            fresh = reset * back
            fresh += read[t, :, 2 * STATE :]
            np.tanh(fresh, out=fresh)
            if inner is not None:
                inner[t] = (state, gate, reset, fresh, back)
            after = out[t]
            np.subtract(state, fresh, out=after)
            after *= gate
            after += fresh
            state = after
        return out

    @staticmethod
    def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities and logarithms of their normalisers, by row."""
        top = logits.max(axis=1, keepdims=True)
        chances = np.exp(logits - top)
        total = chances.sum(axis=1, keepdims=True)
        chances /= total
        return chances, (top + np.log(total))[:, 0]

    def _by_class(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Rows of frequent words by class."""
        near = np.flatnonzero(ids < min(NEAR_WORDS, len(self.vocabulary.words)))
        classes = ids[near] // CLASS_WORDS
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(NEAR_WORDS // CLASS_WORDS + 1))
        for k in np.flatnonzero(np.diff(bounds)):
            yield int(k), near[order[bounds[k] : bounds[k + 1]]]

    def log_chances(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Natural logarithm of what the state decides for each token: its class, and a frequent word within it."""
        rows = np.arange(len(ids))
        logits = states @ self.classes + self.class_bias
        out = logits[rows, self.vocabulary.class_of[ids]] - self._softmax(logits)[1]
        for k, at in self._by_class(ids):
            logits = states[at] @ self.near[k].T + self.near_bias[k]
            out[at] += logits[np.arange(len(at)), ids[at] % CLASS_WORDS] - self._softmax(logits)[1]
        return out

    def slopes(self, symbols: np.ndarray, starts: np.ndarray, ids: np.ndarray, live: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean loss over one window, and the state after it."""
        inner: dict[int, tuple] = {}
        after = self._run(symbols, starts, state, inner)
        flat, wanted = after.reshape(-1, STATE), ids.ravel()
        used = np.flatnonzero(live.ravel())
        states, wanted, scale = flat[used], wanted[used], np.float32(1 / max(1, len(used)))
        wrong = self._softmax(states @ self.classes + self.class_bias)[0]
        wrong[np.arange(len(used)), self.vocabulary.class_of[wanted]] -= 1
        wrong *= scale
        out = {"classes": states.T @ wrong, "class_bias": wrong.sum(axis=0)}
        into = wrong @ self.classes.T
        near, near_bias = np.zeros_like(self.near), np.zeros_like(self.near_bias)
        for k, at in self._by_class(wanted):
            wrong = self._softmax(states[at] @ self.near[k].T + self.near_bias[k])[0]
            wrong[np.arange(len(at)), wanted[at] % CLASS_WORDS] -= 1
            wrong *= scale
            near[k], near_bias[k] = wrong.T @ states[at], wrong.sum(axis=0)
            into[at] += wrong @ self.near[k]
        above = np.zeros_like(flat)
        above[used] = into
        above = above.reshape(after.shape)
        # back through the window; the state before it is taken as given
        d_read = np.empty((*symbols.shape, 3 * STATE), np.float32)
        d_turned = np.empty_like(d_read)
        carried = np.zeros_like(state)
        for t in range(len(symbols) - 1, -1, -1):
            before, gate, reset, fresh, back = inner[t]
            d = above[t] + carried
            d_fresh = d * (1 - gate) * (1 - fresh * fresh)
            d_read[t, :, :STATE] = d * (before - fresh) * gate * (1 - gate)
            d_read[t, :, STATE : 2 * STATE] = d_fresh * back * reset * (1 - reset)
            d_read[t, :, 2 * STATE :] = d_fresh
            d_turned[t] = d_read[t]
            d_turned[t, :, 2 * STATE :] *= reset
            carried = d * gate + d_turned[t] @ self.turn.T
            carried[starts[t]] = 0
        out["turn"] = sum(inner[t][0].T @ d_turned[t] for t in inner)
        order = np.argsort(symbols.ravel(), kind="stable")
        ordered = symbols.ravel()[order]
        first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
        read = np.zeros_like(self.read)
        read[ordered[first]] = np.add.reduceat(d_read.reshape(-1, 3 * STATE)[order], first)
        out |= {"read": read, "near": near, "near_bias": near_bias}
        return np.concatenate([out[name].ravel() for name in self.SHAPES]), after[-1]


def _windows(texts: list[np.ndarray], vocabulary: Vocabulary) -> Iterator[tuple]:
    """Texts laid out over lanes and cut into windows.

    Gives the lanes in use, symbols read, starts, token numbers, which of them
    are real, and the text each belongs to; lanes that end drop out.
    """
    sizes = [len(t) for t in texts]
    lanes = _lanes(sizes, int(np.clip(sum(sizes) // (32 * WINDOW), 8, MOST_LANES)))
    order = [n for lane in lanes for n in lane]
    lengths = np.array([sum(sizes[n] for n in lane) for lane in lanes])
    offsets = np.cumsum(lengths) - lengths
    # all lanes in one row, so that a window is one look-up at each lane's place
    tokens = np.concatenate([texts[n] for n in order])
    ordered = np.array([sizes[n] for n in order])
    owners = np.repeat(np.array(order, dtype=np.int32), ordered)
    starts = np.zeros(len(tokens), dtype=bool)
    starts[np.cumsum(ordered) - ordered] = True
    symbols = np.append(0, vocabulary.symbol[tokens[:-1]]).astype(np.int32)
    symbols[starts] = vocabulary.symbols - 1
    step = np.arange(WINDOW)[:, None]
    for at in range(0, int(lengths[0]), WINDOW):
        used = int((lengths > at).sum())
        live = at + step < lengths[:used]
        place = np.where(live, offsets[:used] + at + step, 0)
        yield used, symbols[place], starts[place] & live, tokens[place], live, owners[place]


def train_on(model: RecurrentModel, texts: list[np.ndarray], squares: np.ndarray, rate: float = RATE) -> None:
    """One pass over ``texts``; steps shrink with the gradients seen so far, kept in ``squares``."""
    parts = [t[i : i + TRAIN_WORDS] for t in texts for i in range(0, len(t), TRAIN_WORDS)]
    state = np.zeros((MOST_LANES, STATE), np.float32)
    for used, symbols, first, token, live, _ in _windows(parts, model.vocabulary):
        slope, state = model.slopes(symbols, first, token, live, state[:used])
        np.clip(slope, -0.1, 0.1, out=slope)
        squares += slope * slope
        model.weights -= np.float32(rate) * slope / np.sqrt(squares)


def score(model: RecurrentModel, texts: list[np.ndarray]) -> np.ndarray:
    """Base-10 logarithm of each complete text's probability, but for the counts of words outside the list."""
    total = np.zeros(len(texts))
    state = np.zeros((MOST_LANES, STATE), np.float32)
    for used, symbols, first, token, live, owner in _windows(texts, model.vocabulary):
        states = model._run(symbols, first, state[:used])
        state = states[-1]
        ids = token[live]
        logs = model.log_chances(states[live], ids) / np.log(10) + model.vocabulary.within[ids]
        total += np.bincount(owner[live], logs, minlength=len(texts))
    return total


def _batches(frames: Iterator[pd.DataFrame], vocabulary: Vocabulary) -> Iterator[tuple[list, list, list]]:
    """Document ids, token numbers and words outside the list, for about BATCH_TOKENS tokens at a time."""
    ids, texts, rare, size = [], [], [], 0
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            numbers, others = vocabulary.encode(text)
            ids.append(doc_id)
            texts.append(numbers)
            rare.append(others)
            size += len(numbers)
            if size >= BATCH_TOKENS:
                yield ids, texts, rare
                ids, texts, rare, size = [], [], [], 0
    if ids:
        yield ids, texts, rare


def _trainer(vocabulary: Vocabulary, weights: np.ndarray) -> Callable:
    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, seen = RecurrentModel(vocabulary, weights.copy()), 0
        squares = np.full_like(model.weights, 1e-6)
        for _, texts, _ in _batches(frames, vocabulary):
            train_on(model, texts, squares)
            seen += sum(map(len, texts))
        if seen:
            yield pd.DataFrame({"tokens": [float(seen)], "weights": [model.weights]})

    return train


def _scorer(vocabulary: Vocabulary, weights: np.ndarray) -> Callable:
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = RecurrentModel(vocabulary, weights)
        for ids, texts, rare in _batches(frames, vocabulary):
            yield pd.DataFrame(
                {
                    "doc_id": ids,
                    "n_tokens": [len(t) for t in texts],
                    "n_known": [int(vocabulary.known[t].sum()) for t in texts],
                    "base_score": [float(vocabulary.base[t].sum()) for t in texts],
                    "score": score(model, texts),
                    "rare": [[w.decode("utf-8", "replace") for w in ws] for ws in rare],
                }
            )

    return run


def count_words(docs: DataFrame) -> DataFrame:
    """Counts of all words of ``docs``; the empty word stands for the ends of texts."""
    words = F.filter(F.split(lower_ascii(text_or_empty()), f"[{SPACE}]+"), lambda w: w != "")
    return docs.select(F.explode(F.concat(words, F.array(F.lit("")))).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    """The most frequent words of bounded length, at most HEAD_WORDS, reach the driver; of the others, only totals.

    Words are taken by steps of frequency, from a small histogram, so no task ranks all words.
    """
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    short = counts.where(F.octet_length("word") <= LONGEST_WORD).withColumn("step", F.floor(16 * F.log2("n")))
    steps, taken = [], 0
    for step, size in sorted(map(tuple, short.groupBy("step").count().collect()), reverse=True):
        taken += size
        if taken > HEAD_WORDS:
            break
        steps.append(step)
    head = sorted(short.where(F.col("step") >= min(steps)).collect(), key=lambda r: (-r["n"], r["word"])) if steps else []
    words = [r["word"].encode() for r in head]
    return Vocabulary(words, np.array([r["n"] for r in head], dtype=float), int(tokens), int(distinct))


def learn(docs: DataFrame, vocabulary: Vocabulary, *, rounds: int = ROUNDS) -> np.ndarray:
    """Weights trained on every text of ``docs`` once; each round takes another part of them.

    The tasks' weights are averaged by position, weighted by tokens, in Spark.
    """
    weights = RecurrentModel(vocabulary).weights
    part = F.pmod(F.xxhash64("doc_id"), F.lit(rounds))
    for r in range(rounds):
        trained = docs.where(part == r).select("doc_id", "text").mapInPandas(_trainer(vocabulary, weights), "tokens double, weights array<float>")
        mean = (
            trained.select("tokens", F.posexplode("weights").alias("at", "w"))
            .groupBy("at")
            .agg((F.sum(F.col("w") * F.col("tokens")) / F.sum("tokens")).alias("w"))
            .toPandas()
        )
        if len(mean):
            weights = mean.sort_values("at")["w"].to_numpy(dtype=np.float32)
    return weights


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log-probability of every document by a model trained on those that are not ``held_out``.

    Gives doc_id, held_out, n_tokens (words and one end), n_known (tokens seen
    in training), train_tokens, base_score (by smoothed word counts alone) and
    score (by the model), both base-10 logarithms.  A null text counts as empty.
    Without training texts, every token is unknown and base_score is 0.
    """
    docs = python_batches(docs)
    training = docs.where(~held_out)
    counts = saved(count_words(training), "word-counts")
    vocabulary = build_vocabulary(counts)
    weights = learn(training, vocabulary)
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double, rare array<string>"
    scored = saved(docs.select("doc_id", "text").mapInPandas(_scorer(vocabulary, weights), schema), "scores")
    # words outside the list are rare, so none is a hot key
    rare = (
        scored.select("doc_id", F.explode("rare").alias("word"))
        .join(counts, "word", "left")
        .groupBy("doc_id")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTH)).alias("logs"), F.count("n").alias("known"))
    )
    logs = F.coalesce("logs", F.lit(0.0))
    return (
        scored.drop("rare")
        .join(rare, "doc_id", "left")
        .select(
            "doc_id",
            held_out.alias("held_out"),
            "n_tokens",
            (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (F.col("base_score") + logs).alias("base_score"),
            (F.col("score") + logs).alias("score"),
        )
    )


def language_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the landed corpus; one document in ten, by the CRC-32 of its id, is kept out of training."""
    docs = table(spark, tables_dir, "documents")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 10 == 0)
