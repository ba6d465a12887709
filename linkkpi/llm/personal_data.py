"""Find personal data by patterns, and learn which other numbers are personal from weak labels.

E-mail addresses, IP addresses, card and phone numbers have exact patterns;
those spans are always reported.  Other groups of digits may be personal too:
phone numbers without a country code, mistyped cards, identity numbers.  No labelled
spans exist, so several simple labelers vote on each candidate: its shape, its
check digit, word lists (gazetteers) of number prefixes, and the words and spans
around it.  Expectation-maximisation over the votes of the whole corpus
estimates how reliable each labeler is and how likely each candidate is personal.
Those estimates train a logistic classifier over the span's own features, which
decides.

The corpus is read twice: to count the combinations of votes and features, and to
report.  The combinations are few by construction, so only a small table of
counts reaches the driver.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import python_batches, table, text_or_empty

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "number")

# The possessive repeats and the look-behinds change no match; they keep the search linear on long runs.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Other groups of 7 to 19 digits that stand alone.
_NUMBER = re.compile(r"(?<![0-9A-Za-z.,+-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?![0-9A-Za-z])")

# Groupings that people write phone, identity and card numbers in.
_SHAPES = re.compile(r"\(?\d{3}\)?[ .-]\d{3}[ .-]?\d{4}|\d{3}-\d{2}-\d{4}|\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{2}([ .]\d{2}){4}")
# First digits of card issuers.
_ISSUERS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65")
# Words before a number that speak for or against personal data, in English, German, French and Spanish.
_FOR = re.compile(r"\b(phone|tel|call|mobile|card|visa|ssn|contact|telefon|handy|karte|téléphone|carte|teléfono|tarjeta)\b", re.I)
_AGAINST = re.compile(r"\b(isbn|order|version|page|total|id|number of|seite|bestellung|commande|pedido|página)\b", re.I)
_BEFORE, _NEAR = 40, 80

LABELERS = ("shape", "check_digit", "prefix", "words", "company")


class Span(NamedTuple):
    start: int
    kind_no: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for those before it."""
    doubled = "0246813579"
    return sum(int(d) if i % 2 == 0 else int(doubled[int(d)]) for i, d in enumerate(reversed(digits))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            yield Span(start, 0, match.end())
            done = match.end()


def base_spans(text: str) -> list[Span]:
    """Spans with exact patterns, by start and then kind."""
    spans = list(_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        spans += [Span(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-9:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = _digits(m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(Span(m.start(), 2, m.end()))
        if "+" in text:
            spans += [Span(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


def candidates(text: str, base: list[Span]) -> Iterator[tuple[Span, tuple[int, ...], tuple[int, ...]]]:
    """Other number spans with the labelers' votes (1, -1, or 0 to abstain) and the span's features."""
    if not _DIGIT.search(text):
        return
    at = 0  # the first base span that may still touch or stand near
    for m in _NUMBER.finditer(text):
        while at < len(base) and base[at].end < m.start() - _NEAR:
            at += 1
        near, inside = False, False
        for other in base[at:]:
            if other.start > m.end() + _NEAR:
                break
            near = True
            inside = inside or (other.start < m.end() and other.end > m.start())
        if inside:
            continue
        digits, before = _digits(m[0]), text[max(0, m.start() - _BEFORE) : m.start()]
        shaped = bool(_SHAPES.fullmatch(m[0]))
        check = (1 if luhn(digits) else -1) if len(digits) >= 13 else 0
        prefix = -1 if len(set(digits)) <= 2 else int(len(digits) >= 13 and digits.startswith(_ISSUERS))
        words = 1 if _FOR.search(before) else -1 if _AGAINST.search(before) else 0
        grouped = int(m[0] != digits)
        votes = (1 if shaped else -1, check, prefix, words, int(near))
        yield Span(m.start(), 4, m.end()), votes, (len(digits), int(shaped), grouped, prefix, words, int(near))


def fit_labelers(votes: np.ndarray, counts: np.ndarray, turns: int = 50) -> np.ndarray:
    """Chance that each row of ``votes`` is personal data, by expectation-maximisation.

    Each labeler has a chance of each vote for personal and for other spans.
    It starts from the majority of votes, and is smoothed so that rare votes stay possible.
    """
    chance = 1 / (1 + np.exp(-votes.sum(axis=1)))
    for _ in range(turns):
        log_odds = np.zeros(len(votes))
        for true, sign in ((chance, 1), (1 - chance, -1)):
            weight = counts * true
            log_odds += sign * np.log(weight.sum() + 1)
            for column in votes.T:
                share = np.array([weight[column == v].sum() + 1 for v in (-1, 0, 1)])
                log_odds += sign * np.log(share / share.sum())[column + 1]
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return chance


def _design(features: np.ndarray) -> np.ndarray:
    """Columns for the classifier: one for each digit count, then the other features, then a constant."""
    lengths = features[:, :1] == np.arange(7, 20)
    return np.hstack([lengths, features[:, 1:], np.ones((len(features), 1))]).astype(float)


def fit_classifier(features: np.ndarray, chance: np.ndarray, counts: np.ndarray, turns: int = 30) -> np.ndarray:
    """Weights of a logistic regression on the estimated chances, by Newton's method with a small penalty."""
    x = _design(features)
    weights = np.zeros(x.shape[1])
    for _ in range(turns):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - chance)) + weights
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights -= np.linalg.solve(curve, slope)
    return weights


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(list(v), list(f)) for t in batch["text"] for _, v, f in candidates(t, base_spans(t))]
        yield pd.DataFrame(rows, columns=["votes", "features"])


def learn(docs: DataFrame) -> np.ndarray | None:
    """Classifier weights from the votes on all candidates of ``docs``; None if there are none."""
    texts = python_batches(docs).select("text").where(F.col("text").rlike("[0-9]"))
    rows = texts.mapInPandas(_votes, "votes array<int>, features array<int>").groupBy("votes", "features").count().collect()
    if not rows:
        return None
    rows.sort()
    votes, features = np.array([r["votes"] for r in rows]), np.array([r["features"] for r in rows])
    counts = np.array([r["count"] for r in rows], dtype=float)
    return fit_classifier(features, fit_labelers(votes, counts), counts)


def find(text: str, weights: np.ndarray | None) -> list[Span]:
    """All spans of personal data in ``text``, by start and then kind."""
    spans = base_spans(text)
    if weights is not None and (others := list(candidates(text, spans))):
        sure = _design(np.array([f for _, _, f in others])) @ weights > 0
        spans = sorted(spans + [s for (s, _, _), ok in zip(others, sure) if ok])
    return spans


def _named(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind_no]}:{s.start}:{s.end}" for s in spans)


def _report(weights: np.ndarray | None) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                spans = find(text, weights)
                counts = np.bincount([s.kind_no for s in spans], minlength=len(KINDS)).tolist()
                base = _named([s for s in spans if s.kind_no < len(BASE_KINDS)])
                rows.append((*counts, hashlib.sha256(base.encode()).hexdigest(), _named(spans)))
            yield pd.DataFrame(rows, columns=[*(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return report


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each kind, all spans, and a digest of those with exact patterns.

    Offsets are in code points, end exclusive.  A null text counts as empty:
    no spans, and the digest of an empty text.
    """
    schema = ", ".join([*(f"n_{k} long" for k in KINDS), "base_sha256 string", "spans string"])
    found = F.pandas_udf(_report(learn(docs)), schema)(text_or_empty())
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")


def _redactor(weights: np.ndarray | None) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def one(text: str | None) -> str | None:
        if text is None:
            return None
        parts, at = [], 0
        for span in find(text, weights):
            if span.end <= at:
                continue
            if span.start >= at:
                parts += [text[at : span.start], f"<{KINDS[span.kind_no].upper()}>"]
            at = span.end
        return "".join([*parts, text[at:]])

    def redact(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([one(t) for t in batch], dtype=object)

    return redact


def redacted(text: Column, weights: np.ndarray | None) -> Column:
    """``text`` with each span of personal data replaced by its kind; overlapping spans become one."""
    return F.pandas_udf(_redactor(weights), "string")(text)


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the landed corpus."""
    return find_personal_data(table(spark, tables_dir, "documents"))
