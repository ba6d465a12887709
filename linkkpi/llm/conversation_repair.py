"""Repair the structure of conversations with the fewest changes, and keep an audit of every edit.

A sound conversation is an optional system turn followed by pairs of a user and an
assistant turn.  Each turn of a damaged one is kept, given another role or deleted, and
empty turns are inserted.  Blank and repeated turns are always deleted.  Of the cheapest
repairs, the one whose audit (the initials of its edits) comes first in ASCII order wins.

The search runs over the turns in order and holds the best repair for each of four
states: nothing yet, or a system, user or assistant turn last.  The audits of the four
share their beginnings as linked edits.  An edit knows its ancestors at distances of 1,
2, 4, ... and a rolling hash of the audit up to it, so two audits of equal cost are
compared by searching for the end of their common beginning.  The letters before that
point are checked, so equal hashes of different audits do no harm.

Edits that all four audits share are final.  They are handed on while the conversation
is still being read, so a task holds the turns on which the audits still differ, not
the conversation.  One conversation is read by one task, from sorted rows that may lie
on disk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkkpi.llm.common import python_batches

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# Added for a turn that stays although its text breaks off.
TRUNCATED_COST = 3
SPACES, STOPS = " \t\n\v\f\r", ".!?"
ROLES = {"u": "user", "a": "assistant"}

# State after a turn with this role initial; a state is the last turn's initial, or "" at the start.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
# The one role that an inserted or changed turn can have in each state.
WANTED = {"": "u", "s": "u", "u": "a", "a": "u"}
SOUND_PAIRS = {"su", "ua", "au"}

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003
# Edits that may be open before those shared by all audits are handed on.
OPEN_EDITS = 256
# Repaired turns in a batch that goes back to Spark.
OUT_ROWS = 512

EDIT_SCHEMA = "conv_id long, step long, edit string, fault string, turn long, role string, text string"
REPORT_SCHEMA = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


class Edit:
    """One edit at the end of an audit, linked to the edits before it."""

    __slots__ = ("letter", "depth", "hash", "ancestors", "turn")

    def __init__(self, before: Edit | None, letter: str = "", turn: tuple = ()):
        self.letter, self.turn, self.ancestors = letter, turn, []
        self.depth = before.depth + 1 if before else 0
        self.hash = (before.hash * _BASE + ord(letter)) % _MODULUS if before else 0
        while before:
            self.ancestors.append(before)
            level = len(self.ancestors) - 1
            before = before.ancestors[level] if level < len(before.ancestors) else None

    def at(self, depth: int) -> Edit:
        """The ancestor at ``depth``, or the edit itself."""
        found, up = self, self.depth - depth
        while up:
            level = up.bit_length() - 1
            found, up = found.ancestors[level], up - (1 << level)
        return found

    def since(self, start: Edit) -> list[Edit]:
        """The edits after ``start`` up to this one, in order."""
        found, edit = [], self
        while edit is not start:
            found.append(edit)
            edit = edit.ancestors[0]
        return found[::-1]


def comes_first(a: Edit, b: Edit) -> bool:
    """Whether the audit ending in ``a`` is before the one ending in ``b`` in ASCII order."""
    depth = min(a.depth, b.depth)
    x, y = a.at(depth), b.at(depth)
    first = None
    if x.hash != y.hash:
        for level in range(len(x.ancestors) - 1, -1, -1):
            if level < len(x.ancestors) and x.ancestors[level].hash != y.ancestors[level].hash:
                x, y = x.ancestors[level], y.ancestors[level]
        first = (x.letter, y.letter)
        x, y = x.ancestors[0], y.ancestors[0]
    # the hashes agree from here back; so must the letters, or an earlier difference decides
    while x is not y:
        if x.letter != y.letter:
            first = (x.letter, y.letter)
        x, y = x.ancestors[0], y.ancestors[0]
    return first[0] < first[1] if first else a.depth < b.depth


def _shared(edits: list[Edit]) -> Edit:
    """The last edit that all audits have in common."""
    depth = min(e.depth for e in edits)
    common = edits[0].at(depth)
    for other in edits[1:]:
        x, y = common, other.at(common.depth)
        if x is not y:
            for level in range(len(x.ancestors) - 1, -1, -1):
                if level < len(x.ancestors) and x.ancestors[level] is not y.ancestors[level]:
                    x, y = x.ancestors[level], y.ancestors[level]
            x = x.ancestors[0]
        common = x
    return common


class Repair:
    """The repair of one conversation, fed turn by turn; hands on its edits as they become final."""

    def __init__(self, conv_id: int):
        self.conv_id, self.root = conv_id, Edit(None)
        self.best: dict[str, tuple[int, Edit]] = {"": (0, self.root)}
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.distinct_turns = self.cost = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.allowed = OPEN_EDITS
        self._insert()

    @property
    def gaps(self) -> int:
        """Turn numbers missing between the first and the last one."""
        return 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.distinct_turns

    def _offer(self, best: dict, state: str, cost: int, before: Edit, letter: str, turn: tuple) -> bool:
        known = best.get(state)
        if known and known[0] < cost:
            return False
        edit = Edit(before, letter, turn)
        if known and known[0] == cost and not comes_first(edit, known[1]):
            return False
        best[state] = (cost, edit)
        return True

    def _insert(self) -> None:
        """Let every state be reached by inserting turns too."""
        changed = True
        while changed:
            changed = False
            for state, (cost, edit) in list(self.best.items()):
                role = WANTED[state]
                turn = (None, None, ROLES[role], "")
                changed |= self._offer(self.best, NEXT[state, role], cost + COST[INSERT], edit, INSERT, turn)

    def _fault(self, text: str, repeated: bool) -> str | None:
        words = text.rstrip(SPACES)
        fault = "blank" if not words else "duplicate" if repeated else "truncated" if words[-1] not in STOPS else None
        if fault:
            self.faults[fault] += 1
        return fault

    def add(self, turn: int | None, role: str, text: str, repeated: bool) -> list[Edit]:
        """Take the next turn; ``repeated`` if an earlier one has the same role and text."""
        fault, initial = self._fault(text, repeated), role[:1]
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        if self.last_initial is not None and self.last_initial + initial not in SOUND_PAIRS:
            self.illegal += 1
        self.last_initial = initial

        best: dict[str, tuple[int, Edit]] = {}
        stays = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, edit) in self.best.items():
            self._offer(best, state, cost + COST[DELETE], edit, DELETE, (fault, turn, role, text))
            if fault in ("blank", "duplicate"):
                continue
            if (state, initial) in NEXT:
                self._offer(best, NEXT[state, initial], cost + stays, edit, KEEP, (fault, turn, role, text))
            other = WANTED[state]
            changed = (fault, turn, ROLES[other], text)
            self._offer(best, NEXT[state, other], cost + COST[REROLE] + stays, edit, REROLE, changed)
        self.best = best
        self._insert()
        # what follows such a state can follow an assistant turn too, after at most one more edit
        most = self.best["a"][0] + max(COST.values())
        self.best = {state: found for state, found in self.best.items() if found[0] <= most}
        return self._settle() if max(e.depth for _, e in self.best.values()) > self.allowed else []

    def _settle(self) -> list[Edit]:
        """Hand on the edits that all audits share, and link the others anew without them."""
        shared = _shared([e for _, e in self.best.values()])
        final = shared.since(self.root)
        self.root = Edit(None)
        anew = {shared: self.root}
        for _, last in self.best.values():
            for edit in last.since(shared):
                if edit not in anew:
                    anew[edit] = Edit(anew[edit.ancestors[0]], edit.letter, edit.turn)
        self.best = {state: (cost, anew[edit]) for state, (cost, edit) in self.best.items()}
        self.allowed = OPEN_EDITS + 2 * max(e.depth for _, e in self.best.values())
        return final

    def finish(self) -> list[Edit]:
        """The remaining edits of the best repair that ends soundly."""
        (self.cost, last), other = self.best[""] if "" in self.best else self.best["a"], self.best["a"]
        if other[0] < self.cost or (other[0] == self.cost and other[1] is not last and comes_first(other[1], last)):
            self.cost, last = other
        return last.since(self.root)


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[Repair, list[Edit], bool]]:
    """For sorted turns: each conversation's repair, its next final edits, and whether they are its last."""
    repair = None
    rows = chain.from_iterable(
        zip(b["conv_id"].tolist(), b["turn"].tolist(), b["role"].tolist(), b["text"].tolist(), b["repeated"].tolist())
        for b in batches
    )
    for conv_id, turn, role, text, repeated in rows:
        if repair is None or conv_id != repair.conv_id:
            if repair:
                yield repair, repair.finish(), True
            repair = Repair(conv_id)
        final = repair.add(None if pd.isna(turn) else int(turn), role, text, repeated)
        if final:
            yield repair, final, False
    if repair:
        yield repair, repair.finish(), True


def _sorted_turns(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in one partition and in order, with nulls as empty texts and repeats marked."""
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # the rows stay where the first shuffle puts them: both sorts are local
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.repartition("conv_id").withColumn("repeated", F.row_number().over(same) > 1)
    return python_batches(marked.sortWithinPartitions("conv_id", "turn", "role", "text", "repeated"))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation in order: ``step``, ``edit``, ``fault``, and the turn it leaves or deletes.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by number (null
    first), then role and text.  Without the rows whose ``edit`` is D, the result is the
    repaired conversations; an inserted turn has no number.  Null roles and texts are
    like empty ones, and rows without a conv_id are left out.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, step, names = [], 0, [c.split()[0] for c in EDIT_SCHEMA.split(", ")]
        for repair, final, last in _edits(batches):
            for edit in final:
                out.append((repair.conv_id, step, edit.letter, *edit.turn))
                step += 1
                if len(out) == OUT_ROWS:
                    yield pd.DataFrame(out, columns=names).astype({"turn": "Int64"})
                    out = []
            step = 0 if last else step
        if out:
            yield pd.DataFrame(out, columns=names).astype({"turn": "Int64"})

    return _sorted_turns(turns).mapInPandas(run, EDIT_SCHEMA)


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and audit of its repair, and a digest of the repaired turns.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the
    turns with that fault (the first that applies), ``illegal`` the neighbours whose roles
    can't follow each other.  ``repaired_sha256`` is that of the lines ``role:text``.  Input
    as for ``repaired_turns``; a conversation without rows has none here either.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in REPORT_SCHEMA.split(", ")]
        out, audit, digest, between = [], [], hashlib.sha256(), b""
        for repair, final, last in _edits(batches):
            for edit in final:
                audit.append(edit.letter)
                if edit.letter != DELETE:
                    digest.update(between + f"{edit.turn[2]}:{edit.turn[3]}".encode())
                    between = b"\n"
            if last:
                counts = (repair.gaps, *repair.faults.values(), repair.illegal, repair.cost)
                out.append((repair.conv_id, *counts, "".join(audit), digest.hexdigest()))
                audit, digest, between = [], hashlib.sha256(), b""
                if len(out) == OUT_ROWS:
                    yield pd.DataFrame(out, columns=names)
                    out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    return _sorted_turns(turns).mapInPandas(run, REPORT_SCHEMA)
