"""Repairs against a search of all edits; the conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from linkkpi.llm import conversation_repair as cr

ROLES = ["system", "user", "assistant", "tool", ""]
TEXTS = ["Hi.", "Yes!", "breaks off", " \n", "", "Why? ", "one.", "two.", "three."]


def _faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\v\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return found


def _search(rows):
    """The cheapest audit, first in ASCII order, by trying every edit at every place."""
    faults, best = _faults(rows), []

    def go(i, cost, audit, lines, initials, inserts):
        if best and cost > best[0][0]:
            return
        if not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            best.append((cost, audit, lines))
            best.sort()
            del best[1:]
        if inserts < 2:
            for role in ("user", "assistant"):
                go(i, cost + 3, audit + "I", [*lines, f"{role}:"], initials + role[0], inserts + 1)
        if i < len(rows):
            _, role, text = rows[i]
            go(i + 1, cost + 4, audit + "D", lines, initials, 0)
            if faults[i] not in ("blank", "duplicate"):
                stay = 3 * (faults[i] == "truncated")
                go(i + 1, cost + stay, audit + "K", [*lines, f"{role}:{text}"], initials + (role[:1] or "?"), 0)
                for new in ("user", "assistant"):
                    go(i + 1, cost + 3 + stay, audit + "R", [*lines, f"{new}:{text}"], initials + new[0], 0)

    go(0, 0, "", [], "", 0)
    return best[0]


@pytest.fixture(params=[256, 1])
def open_edits(request, monkeypatch):
    """Also with final edits handed on at once."""
    monkeypatch.setattr(cr, "OPEN_EDITS", request.param)


def test_cheapest_repair_equals_a_full_search(open_edits):
    rng = random.Random(5)
    for _ in range(250):
        rows = [(i, rng.choice(ROLES), rng.choice(TEXTS)) for i in range(rng.randint(1, 6))]
        repair, edits, seen = cr.Repair(1), [], set()
        for turn, role, text in rows:
            edits += repair.add(turn, role, text, (role, text) in seen)
            seen.add((role, text))
        edits += repair.finish()
        lines = [f"{e.turn[2]}:{e.turn[3]}" for e in edits if e.letter != "D"]
        assert (repair.cost, "".join(e.letter for e in edits), lines) == _search(rows)


def test_equal_hashes_do_not_decide(monkeypatch):
    monkeypatch.setattr(cr, "_MODULUS", 2)
    rng = random.Random(3)
    root = cr.Edit(None)
    for _ in range(300):
        words = ["".join(rng.choice("DIK") for _ in range(rng.randint(1, 12))) for _ in range(2)]
        ends = []
        for word in words:
            edit = root
            for letter in word:
                edit = cr.Edit(edit, letter)
            ends.append(edit)
        assert cr.comes_first(*ends) == (words[0] < words[1])


def test_long_conversation_is_handed_on_in_parts():
    rng = random.Random(7)
    repair, edits, most = cr.Repair(1), [], 0
    for i in range(20000):
        edits += repair.add(i, "assistant" if (i % 2) ^ (rng.random() < 0.05) else "user", f"turn {i}.", False)
        most = max(most, max(e.depth for _, e in repair.best.values()))
    assert most < 4 * cr.OPEN_EDITS and len(edits) > 19000


def test_report_and_turns_agree(spark):
    rng = random.Random(8)
    rows = [(c, rng.choice([None, *range(6)]), rng.choice([None, *ROLES]), rng.choice([None, *TEXTS]), 0) for c in range(60) for _ in range(c % 8)]
    rows += [(None, 1, "user", "left out.", 0), (99, 3, "user", "x" * 200_000 + ".", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, repeated int")
    report = {r["conv_id"]: r for r in cr.repair_report(turns).collect()}
    edits = {}
    for r in sorted(cr.repaired_turns(turns).collect(), key=lambda r: (r["conv_id"], r["step"])):
        edits.setdefault(r["conv_id"], []).append(r)
    assert set(report) == set(edits) == {r[0] for r in rows} - {None}
    for conv, r in report.items():
        mine = sorted(((t, ro or "", te or "") for c, t, ro, te, _ in rows if c == conv), key=lambda x: (x[0] is not None, x[0] or 0, *x[1:]))
        faults, initials = _faults(mine), [m[1][:1] for m in mine]
        numbers = {m[0] for m in mine} - {None}
        assert [r[f] for f in ("blank", "duplicate", "truncated")] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert r["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        if len(mine) < 7:
            assert (r["cost"], r["audit"]) == _search(mine)[:2]
        kept = "\n".join(f"{e['role']}:{e['text']}" for e in edits[conv] if e["edit"] != "D")
        assert r["audit"] == "".join(e["edit"] for e in edits[conv]) and r["repaired_sha256"] == hashlib.sha256(kept.encode()).hexdigest()
    assert cr.repair_report(turns.limit(0)).count() == 0
