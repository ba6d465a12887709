"""Find benchmark items in documents, edited copies included, by pieces that edits must leave whole.

An item is cut into one more piece than a copy may have edits.  An edit touches at
most one piece, so every copy within the limit holds at least one piece as it was.
The pieces of all items are looked up at every word of a document, which misses no
copy.  Hits are verified by exact edit distance over words.

The benchmark is a fixed query set.  It goes through the driver in blocks of
bounded size, and each block is compared with all documents in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import python_batches, table
from linkkpi.session import saved

# Edits allowed in a copy, as a share of the item's words.
MAX_EDITS = 0.2
# Items compared in one pass over the documents.
BLOCK_ITEMS = 20_000
# Words of a piece that are looked up; the rest of a longer piece is left to the verification.
PIECE_WORDS = 8
BATCH_WORDS = 1 << 18
_TABLE_BITS = 22
_ODD = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """Words of ``text`` with A to Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def edit_distances(item: np.ndarray, window: np.ndarray, free_start: bool) -> np.ndarray:
    """Edits between ``item`` and the part of ``window`` up to each end; with ``free_start``, from the best start."""
    steps = np.arange(len(window) + 1)
    row = np.zeros_like(steps) if free_start else steps
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (window != word))
        # a cell may also follow any cell to its left, at one edit a word
        row = np.minimum.accumulate(new - steps) + steps
    return row


def best_copy(item: np.ndarray, window: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits that turn ``item`` into a part of ``window``, and that part's start and end."""
    ends = edit_distances(item, window, free_start=True)
    end = int(ends.argmin())
    lengths = edit_distances(item[::-1], window[:end][::-1], free_start=False)
    return int(ends[end]), end - int(lengths.argmin()), end


def _joined(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of word sequences, each with one more word."""
    mixed = (keys ^ words.astype(np.uint64)) * _ODD
    return (mixed ^ (mixed >> np.uint64(31))) * _ODD


class ItemIndex:
    """The pieces of a block of items, for copies with at most ``max_edits`` of an item's words edited."""

    def __init__(self, rows: list[tuple[int, list[bytes]]], max_edits: float = MAX_EDITS):
        self.words: dict[bytes, int] = {}
        self.ids = [i for i, _ in rows]
        self.items = [np.array([self.words.setdefault(w, len(self.words) + 1) for w in ws]) for _, ws in rows]
        self.allows = np.array([int(max_edits * len(item)) for item in self.items])
        sizes = np.array([len(item) for item in self.items])
        pieces = np.minimum(self.allows + 1, sizes)
        owners = np.repeat(np.arange(len(rows)), pieces)
        nth = np.arange(len(owners)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        offsets = nth * sizes[owners] // pieces[owners]
        lengths = np.minimum((nth + 1) * sizes[owners] // pieces[owners] - offsets, PIECE_WORDS)
        self.lengths = set(lengths.tolist())
        laid, begins = np.concatenate(self.items), np.cumsum(sizes) - sizes
        keys = np.zeros(len(owners), dtype=np.uint64)
        for n in range(max(self.lengths)):
            longer = np.flatnonzero(lengths > n)
            keys[longer] = _joined(keys[longer], laid[(begins[owners] + offsets)[longer] + n])
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners, self.offsets = keys[order], owners[order], offsets[order]
        self.maybe = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.maybe[keys >> np.uint64(64 - _TABLE_BITS)] = True

    def hits(self, words: np.ndarray) -> np.ndarray:
        """Distinct (item number, place where a whole copy would begin) for all pieces in ``words``, which end with a 0."""
        starts = np.flatnonzero(words)
        keys = np.zeros(len(starts), dtype=np.uint64)
        found = [np.empty((0, 2), dtype=np.int64)]
        for n in range(max(self.lengths)):
            # sequences end at words that no item has
            following = words[starts + n]
            going = following > 0
            starts, keys = starts[going], _joined(keys[going], following[going])
            if n + 1 not in self.lengths:
                continue
            some = np.flatnonzero(self.maybe[keys >> np.uint64(64 - _TABLE_BITS)])
            low, high = (np.searchsorted(self.keys, keys[some], side) for side in ("left", "right"))
            counts = high - low
            entry = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            found.append(np.stack([self.owners[entry], np.repeat(starts[some], counts) - self.offsets[entry]], axis=1))
        return np.unique(np.concatenate(found), axis=0)


def _search(index: ItemIndex) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    longest = max(map(len, index.items))
    # words between texts, so that no window reaches into the next text
    gap = np.zeros(longest + int(index.allows.max()) + 1, dtype=np.int64)

    def copies(doc_ids: list[int], texts: list[np.ndarray]) -> pd.DataFrame:
        laid = np.concatenate([gap, *(part for t in texts for part in (t, gap))])
        sizes = np.array([len(t) + len(gap) for t in texts])
        begins = len(gap) + np.cumsum(sizes) - sizes
        out = []
        # hits are in order of item and place; those within reach of each other are verified together
        found = index.hits(laid)
        apart = (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) > index.allows[found[1:, 0]])
        groups = np.flatnonzero(np.append(len(found) > 0, apart))
        for low, high in zip(groups, [*groups[1:], len(found)]):
            n, item, allowed = found[low, 0], index.items[found[low, 0]], index.allows[found[low, 0]]
            first = max(0, found[low, 1] - allowed)
            window = laid[first : found[high - 1, 1] + len(item) + allowed]
            if np.isin(item, window).sum() < len(item) - allowed:
                continue
            edits, low, high = best_copy(item, window)
            if edits <= allowed:
                doc = int(np.searchsorted(begins, first + high, "right")) - 1
                out.append((doc_ids[doc], index.ids[n], edits, first + low - begins[doc], high - low))
        return pd.DataFrame(out, columns=["doc_id", "item_id", "edits", "start_word", "words"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = index.words.get
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ws = words_of(text)
                ids.append(doc_id)
                texts.append(np.fromiter(map(known, ws, repeat(0)), dtype=np.int64, count=len(ws)))
                size += len(ws)
                if size > BATCH_WORDS:
                    yield copies(ids, texts)
                    ids, texts, size = [], [], 0
        if ids:
            yield copies(ids, texts)

    return search


def _blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Items with words, at most ``size`` at a time."""
    block: list[tuple[int, list[bytes]]] = []
    for row in benchmark.select("item_id", "text").toLocalIterator():
        if words := words_of(row["text"]):
            block.append((row["item_id"], words))
            if len(block) == size:
                yield block
                block = []
    if block:
        yield block


def find_copies(
    docs: DataFrame, benchmark: DataFrame, *, max_edits: float = MAX_EDITS, block_items: int = BLOCK_ITEMS
) -> DataFrame:
    """Copies of benchmark items in documents: doc_id, item_id, edits, start_word, words.

    A copy differs from the item in at most ``max_edits`` of its words.  Each
    pair has one row: its copy with the fewest edits, the first of those.
    ``benchmark`` has item_id and text.  Items without words match nothing;
    equal items all match.  A document whose text is null has no copies.
    """
    schema = "doc_id long, item_id long, edits int, start_word long, words int"
    texts = python_batches(docs).select("doc_id", "text").where("text IS NOT NULL")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in _blocks(benchmark, block_items):
        found = found.union(texts.mapInPandas(_search(ItemIndex(block, max_edits)), schema))
    best = F.min(F.struct("edits", "start_word", "words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no copy of a benchmark item."""
    # stored first, so that Spark knows their size before it joins them with the texts
    held = saved(find_copies(docs, benchmark).select("doc_id").distinct(), "copies")
    return docs.join(held, "doc_id", "left_anti")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of the landed benchmark's items in the landed corpus."""
    return find_copies(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
