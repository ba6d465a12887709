"""Find secrets in texts, and tell live-looking credentials from widely copied examples.

Candidates are found by pattern.  A candidate's value is then looked up in the
whole corpus: how many documents hold it, and how many owners (sources) those
documents have.  A key from a tutorial is copied by many owners; a leaked one
stays with its own.

Everything here is DataFrame expressions.  Only SHA-256 digests of the values
are stored and shuffled, never the secrets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.llm.common import table, text_or_empty
from linkkpi.session import saved

# kind: (pattern, group that holds the value, least length of that group).
# A match whose value is too short is dropped, and the search goes on after it.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    # Public formats of vendor tokens, signed web tokens and private keys.
    "vendor": (
        r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|sk_live_[A-Za-z0-9]{16,}"
        r"|eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}|-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----",
        0,
        16,
    ),
}
BASE_KINDS = ("assign", "access", "hex")
# A value found with at least this many owners counts as a copied example.
EXAMPLE_OWNERS = 3

_SPAN = "array<struct<start:int,kind_no:int,kind:string,stop:int,value:string>>"


def _running_sums(lengths: Column) -> Column:
    """Each element of an array plus all before it, in as many passes as the size has binary digits."""
    steps = F.transform(
        F.sequence(F.lit(0), F.ceil(F.log2(F.size(lengths))).cast("int")), lambda k: F.call_function("shiftleft", F.lit(1), k)
    )
    return F.aggregate(
        steps, lengths, lambda sums, step: F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0)))
    )


def _spans(text: Column, kind_no: int, kind: str) -> Column:
    """Spans of one kind with code point offsets, end exclusive.

    Splitting by the pattern gives the gaps between its matches, so the offsets
    are running sums of the lengths of gaps and matches.
    """
    pattern, group, least = PATTERNS[kind]
    found = F.struct(
        F.split(text, pattern, -1).alias("gaps"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hits"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("values"),
    )

    def placed(f: Column) -> Column:
        lengths = F.transform(f["hits"], lambda hit, i: F.length(hit) + F.length(F.get(f["gaps"], i)))
        return F.transform(F.array(_running_sums(lengths)), lambda ends: spans(f, ends))[0]

    def spans(f: Column, ends: Column) -> Column:
        def span(i: Column) -> Column:
            end, value = F.get(ends, i), F.get(f["values"], i)
            return F.struct(
                (end - F.length(F.get(f["hits"], i))).alias("start"),
                F.lit(kind_no).alias("kind_no"),
                F.lit(kind).alias("kind"),
                end.alias("stop"),
                F.sha2(value, 256).alias("value"),
            )

        every = F.sequence(F.lit(0), F.size(f["hits"]) - 1)
        return F.transform(F.filter(every, lambda i: F.length(F.get(f["values"], i)) >= least), span)

    none = F.array().cast(_SPAN)
    return F.when(F.regexp_like(text, F.lit(pattern)), F.transform(F.array(found), placed)[0]).otherwise(none)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def find_candidates(docs: DataFrame, repository: str = "doc_id", owner: str = "source") -> DataFrame:
    """doc_id, repository, owner and the spans of every document, by start and then kind; a null text has none."""
    text = text_or_empty()
    kinds = [_spans(text, i, kind) for i, kind in enumerate(PATTERNS)]
    return docs.select(
        F.col("doc_id"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner).cast("string").alias("owner"),
        F.array_sort(F.concat(*kinds)).alias("spans"),
    )


def ownership(candidates: DataFrame) -> DataFrame:
    """Per candidate value, in how many repositories and with how many owners it is found (null counts as one)."""
    values = candidates.select(
        "repository", "owner", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value")
    )
    return (
        values.distinct()
        .groupBy("value", "owner")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value")
        .agg(F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"))
    )


def scan_secrets(docs: DataFrame, *, example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """Per document its secrets: counts by kind, spans, and how many are live-looking or copied examples.

    ``spans`` joins kind:start:end of every span; ``base_sha256`` is the digest
    of that text for the kinds assign, access and hex alone.  Every document
    has a row; one without secrets has zero counts and empty ``spans``.
    """
    found = saved(find_candidates(docs), "secrets")
    spread = ownership(found)
    judged = (
        found.select("doc_id", F.explode("spans").alias("s"))
        .select("doc_id", F.col("s.value").alias("value"))
        .join(spread, "value")
        .groupBy("doc_id")
        .agg(
            F.count_if(F.col("owners") < example_owners).alias("n_live"),
            F.count_if(F.col("owners") >= example_owners).alias("n_example"),
            F.max("owners").alias("most_owners"),
        )
    )
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS LONG)").alias(f"n_{k}") for k in PATTERNS]
    return (
        found.select(
            "doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans")
        )
        .join(judged, "doc_id", "left")
        .fillna(0, ["n_live", "n_example", "most_owners"])
    )


def secret_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the landed corpus."""
    return scan_secrets(table(spark, tables_dir, "documents"))
