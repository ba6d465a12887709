"""Count a byte-level BPE tokenizer's tokens with a compiled finite-state transducer.

Such a tokenizer first splits a text into pieces (a word with its leading
space, a run of digits, a contraction, ...), then merges bytes within each
piece.  The split is compiled into a transducer over character classes: its
transitions say where a piece ends.  The transition that ends a piece emits that
piece's token count, which the tokenizer's own merge table gives once per
distinct piece.

A transducer looks sequential, but it is not run that way.  The texts of a batch
are cut into chunks of equal length; every chunk is run from every state at
once, which gives it a map from first to last state.  A parallel prefix scan
composes the maps, so each chunk learns the state it really starts in.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import python_batches, table, text_or_empty

LIMIT = 1024
TOKENIZER_FILE = "byte_bpe_50k.json"
CHUNK = 256
# Characters handled at once, and distinct pieces remembered by a worker.
BATCH_CHARS, KNOWN_PIECES = 1 << 20, 1 << 19

# Character classes.  GLUE is a space before a visible character, which begins
# that character's piece; LONE is other white space there, a piece of its own.
LETTER, NUMBER, OTHER, BLANK, GLUE, LONE, SHORT, LONG = range(8)
# SHORT and LONG are apostrophes that begin 's 't 'm 'd or 're 've 'll, if a piece begins with them.
# States: the class of the running piece, or how much of a contraction is left.
CLASSES, STATES = 8, 9
DONE, LEFT_2 = LONE, 8


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, for state * CLASSES + class."""
    step = np.tile(np.arange(CLASSES, dtype=np.uint8), (STATES, 1))
    starts = np.ones((STATES, CLASSES), dtype=bool)

    def stay(state: int, classes: tuple, to: int) -> None:
        step[state, list(classes)] = to
        starts[state, list(classes)] = False

    marks = (OTHER, SHORT, LONG)
    stay(LETTER, (LETTER,), LETTER)
    stay(NUMBER, (NUMBER,), NUMBER)
    stay(OTHER, marks, OTHER)
    stay(BLANK, (BLANK,), BLANK)
    stay(GLUE, (LETTER,), LETTER)
    stay(GLUE, (NUMBER,), NUMBER)
    stay(GLUE, marks, OTHER)
    stay(SHORT, (LETTER,), DONE)
    stay(LONG, (LETTER,), LEFT_2)
    stay(LEFT_2, (LETTER,), DONE)
    return step.ravel(), starts.ravel()


STEP, STARTS = _transitions()


class Transducer:
    """Token counts by one tokenizer file; compiled once in each Python worker."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.classes = np.full(0x110000, 255, dtype=np.uint8)
        self.known: dict[str, int] = {}

    def _learn_classes(self, codes: np.ndarray) -> None:
        """Ask the tokenizer how it treats characters not seen before: each joins a run of its own class only."""
        for code in np.unique(codes[self.classes[codes] == 255]):
            char = chr(code)
            joins = [len(self.split(sample + char)) == 1 for sample in ("a", "1", "!")]
            self.classes[code] = joins.index(True) if any(joins) else BLANK

    def _symbols(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Each character's class, in view of the characters after it in its text."""
        self._learn_classes(codes)
        kind = self.classes[codes]
        ends = np.append(first[1:], True)
        before_visible = ~ends & (np.append(kind[1:], BLANK) != BLANK)
        blank = (kind == BLANK) & before_visible
        kind[blank] = np.where(codes[blank] == 32, GLUE, LONE)
        quotes = np.flatnonzero((codes == 39) & ~ends)
        next1 = codes[quotes + 1]
        kind[quotes[np.isin(next1, [ord(c) for c in "stmd"])]] = SHORT
        far = quotes + 2 < len(codes)
        far[far] = ~first[quotes[far] + 2]
        quotes, next1 = quotes[far], next1[far]
        pairs = next1.astype(np.int64) << 32 | codes[quotes + 2]
        kind[quotes[np.isin(pairs, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])]] = LONG
        return kind

    def piece_starts(self, codes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Where pieces start in texts laid end to end; ``first`` marks each text's first character."""
        n = len(codes)
        rows = -(-n // CHUNK)
        symbols = np.full(rows * CHUNK, BLANK, dtype=np.uint8)
        symbols[:n] = self._symbols(codes, first)
        resets = np.zeros(rows * CHUNK, dtype=bool)
        resets[:n] = first
        symbols, resets = (np.ascontiguousarray(x.reshape(rows, CHUNK).T) for x in (symbols, resets))

        maps = np.repeat(np.arange(STATES, dtype=np.uint8)[:, None], rows, axis=1)
        for symbol, reset in zip(symbols, resets):
            maps[:, reset] = DONE
            maps = STEP[maps.astype(np.int16) * CLASSES + symbol]
        reach = 1
        while reach < rows:  # parallel prefix scan: each map takes in the one `reach` chunks before it
            maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach].copy(), axis=0)
            reach *= 2

        state = np.append(np.uint8(DONE), maps[DONE, :-1])
        out = np.empty((CHUNK, rows), dtype=bool)
        for i, (symbol, reset) in enumerate(zip(symbols, resets)):
            state[reset] = DONE
            at = state.astype(np.int16) * CLASSES + symbol
            out[i], state = STARTS[at], STEP[at]
        return np.flatnonzero(out.T.ravel()[:n])

    def _emitted(self, pieces: list[str]) -> np.ndarray:
        counts = list(map(self.known.get, pieces))
        if None in counts:
            new = list({p for p, c in zip(pieces, counts) if c is None})
            if len(self.known) + len(new) > KNOWN_PIECES:
                self.known.clear()
                new = list(set(pieces))
            encoded = self.tokenizer.encode_batch_fast(new, add_special_tokens=False)
            self.known.update(zip(new, map(len, encoded)))
            counts = list(map(self.known.__getitem__, pieces))
        return np.array(counts, dtype=np.int64)

    def _count_plain(self, texts: list[str]) -> np.ndarray:
        """Counts of texts without special tokens."""
        sizes = np.array([len(t) for t in texts], dtype=np.int64)
        total = np.zeros(len(texts), dtype=np.int64)
        joined = "".join(texts)
        if not joined:
            return total
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        begins = np.cumsum(sizes) - sizes
        first = np.zeros(len(codes), dtype=bool)
        first[begins[sizes > 0]] = True
        starts = self.piece_starts(codes, first)
        bounds = starts.tolist()
        counts = self._emitted([joined[a:b] for a, b in zip(bounds, [*bounds[1:], len(joined)])])
        total[sizes > 0] = np.add.reduceat(counts, np.searchsorted(starts, begins[sizes > 0]))
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Number of tokens of each text; a special token's own string counts as that token."""
        if not self.specials:
            return self._count_plain(texts)
        special = re.compile("|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))))
        parts = [special.split(t) for t in texts]
        plain = self._count_plain([p for ps in parts for p in ps])
        sizes = np.array([len(ps) for ps in parts], dtype=np.int64)
        return np.add.reduceat(plain, np.cumsum(sizes) - sizes) + sizes - 1 if texts else plain


@lru_cache(maxsize=2)
def _compiled(path: str) -> Transducer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    return Transducer(path)


def _runs(texts: list[str]) -> Iterator[slice]:
    """Slices of about BATCH_CHARS characters; a longer text has a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BATCH_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += len(text)
    if texts:
        yield slice(start, len(texts))


def _counter(path: str) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        transducer = _compiled(path)
        for batch in batches:
            texts = batch.tolist()
            found = [transducer.count(texts[part]) for part in _runs(texts)]
            yield pd.Series(np.concatenate(found) if found else [], dtype="int64")

    return count


def count_tokens(docs: DataFrame, tokenizer_path: str, *, limit: int = LIMIT) -> DataFrame:
    """doc_id, bytes and tokens of every whole text, and whether it has over ``limit`` tokens.

    ``tokenizer_path`` is a tokenizer file in JSON with a byte-level
    pre-tokenizer, readable on every executor.  A null text counts as empty.
    """
    n_tokens = F.pandas_udf(_counter(tokenizer_path), "long")
    text = text_or_empty()
    return python_batches(docs).select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), n_tokens(text).alias("n_tokens")
    ).withColumn("over_limit", F.col("n_tokens") > limit)


def token_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of the landed corpus by the tokenizer in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return count_tokens(table(spark, tables_dir, "documents"), path)
