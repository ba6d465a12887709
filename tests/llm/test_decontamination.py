"""Benchmark copies: brute-force edit distance, recall on edited copies, and odd rows."""

from __future__ import annotations

import numpy as np

from linkkpi.llm import decontamination as dc


def _brute(item, window):
    best = len(item)
    for a in range(len(window) + 1):
        row = list(range(len(item) + 1))
        best = min(best, row[-1])
        for word in window[a:]:
            new = [row[0] + 1]
            for j, w in enumerate(item):
                new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (w != word)))
            row = new
            best = min(best, row[-1])
    return best


def test_edit_distance_equals_brute_force():
    rng = np.random.default_rng(3)
    for _ in range(60):
        item, window = rng.integers(1, 5, rng.integers(1, 9)), rng.integers(1, 5, rng.integers(0, 14))
        edits, start, end = dc.best_copy(item, window)
        assert edits == _brute(item.tolist(), window.tolist())
        assert 0 <= start <= end <= len(window)


def _corpus(rng, edits):
    """Made-up items and documents; each document holds one item with a share of its words edited."""
    common = [f"c{i}" for i in range(30)]

    def prose(n):
        return [common[rng.integers(30)] if rng.random() < 0.5 else f"w{rng.integers(5000)}" for _ in range(n)]

    items = [prose(int(rng.integers(15, 58))) for _ in range(60)]
    docs = []
    for i, item in enumerate(items):
        copy = list(item)
        for _ in range(int(edits * len(item))):
            at = int(rng.integers(len(copy)))
            change = rng.integers(3)
            copy[at : at + (change != 0)] = [] if change == 1 else ["edited"]
        docs.append((i, " ".join(prose(80) + copy + prose(50))))
    clean = [(1000 + i, " ".join(prose(300))) for i in range(60)]
    return [(i, " ".join(w)) for i, w in enumerate(items)], docs + clean


def test_edited_copies_are_found_and_clean_texts_left_alone(spark):
    for edits in (0.0, 0.1, 0.2):
        items, docs = _corpus(np.random.default_rng(5), edits)
        found = dc.find_copies(
            spark.createDataFrame(docs, "doc_id long, text string"),
            spark.createDataFrame(items, "item_id long, text string"),
        ).collect()
        assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(i, i) for i, _ in items]


def _found(spark, items, copies):
    """Items found in documents that each hold one made-up copy."""
    docs = [(n, " ".join(["before", *copy, "after"])) for n, copy in copies.items()]
    bench = [(n, " ".join(item)) for n, item in items.items()]
    return {
        r["item_id"]
        for r in dc.find_copies(
            spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(bench, "item_id long, text string")
        ).collect()
        if r["doc_id"] == r["item_id"]
    }


def test_short_items_are_found_with_as_many_edits_as_allowed(spark):
    items = {100 * n + i: [f"w{n}x{i}x{k}" for k in range(n)] for n in range(5, 21) for i in range(10)}
    rng, copies = np.random.default_rng(6), {}
    for key, item in items.items():
        changed = set(rng.choice(len(item), int(dc.MAX_EDITS * len(item)), replace=False).tolist())
        copies[key] = ["edited" if k in changed else w for k, w in enumerate(item)]
    assert _found(spark, items, copies) == set(items)


def test_verbatim_copies_of_the_shortest_items_are_found(spark):
    items = {100 * n + i: [f"w{n}x{i}x{k}" for k in range(n)] for n in range(1, 13) for i in range(20)}
    assert _found(spark, items, items) == set(items)


def test_odd_rows(spark):
    long = "a b c d e f g h i j k l m n o p"
    items = [(1, None), (2, " "), (3, long.upper()), (4, long), (5, "solo")]
    docs = [(1, None, 0), (2, "", 0), (3, long, 0), (3, long, 0), (4, f"x {long} y {long}", 0), (5, "x Solo", 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = dc.find_copies(table, bench)
    want = {(3, 3, 0, 0, 16), (3, 4, 0, 0, 16), (4, 3, 0, 1, 16), (4, 4, 0, 1, 16), (5, 5, 0, 1, 1)}
    assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
    assert {r["doc_id"] for r in dc.without_copies(table, bench).collect()} == {1, 2}
    assert dc.find_copies(table.limit(0), bench).count() == 0
    assert dc.find_copies(table, bench.limit(0)).count() == 0
