"""Near duplicates against brute force over all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from linkkpi.llm import simhash


def _print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints):
    """Smallest id reachable over links of at most two bits."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def test_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = []
    for i in range(60):
        words = [f"W{rng.integers(900)}" for _ in range(150)]
        for copy in range(int(rng.integers(1, 4))):
            words[int(rng.integers(150))] = "edit"
            rows.append((len(rows), " ".join(words)))
    n = len(rows)
    rows += [(n, None), (n + 1, ""), (n + 2, "one"), (n + 3, "ONE"), (n + 4, "two é"), (n + 5, "\x0b long " * 20000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in simhash.near_duplicates(table).collect()}
    prints = {i: _print(t) for i, t in rows}
    groups = _groups(prints)
    assert got == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert {r["doc_id"] for r in simhash.without_near_duplicates(table).collect()} == set(groups.values())
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_links_equal_brute_force_for_any_number_of_segments(spark):
    rng = np.random.default_rng(8)
    prints = {0, 1 << 63, 0b11 << 31, 0b111 << 20, (1 << 64) - 1}
    for base in (0x0123456789ABCDEF, 0xF0F0F0F0F0F0F0F0):
        for _ in range(60):
            prints.add(base ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(4), replace=False)))
    ids = dict(enumerate(sorted(prints)))
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in ids.items()]
    table = spark.createDataFrame(rows, "fingerprint long, id long")
    for max_bits, segments in ((0, 2), (1, 2), (2, 1), (2, 2), (2, 3), (2, 5), (3, 2)):
        want = sorted((a, b) for a in ids for b in ids if a < b and (ids[a] ^ ids[b]).bit_count() <= max_bits)
        assert sorted(map(tuple, simhash.near_links(table, max_bits, segments).collect())) == want


def test_more_segments_need_smaller_balls():
    assert [len(ball) for _, ball in simhash.segment_balls(2, 2)] == [33, 1]
    assert [len(ball) for _, ball in simhash.segment_balls(2, 4)] == [1, 1, 1]
    assert [len(ball) for _, ball in simhash.segment_balls(0, 2)] == [1]
