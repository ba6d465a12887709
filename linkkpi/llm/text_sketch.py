"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch of the text's set of paragraph
digests.  Each digest is added to one cell in each of three subtables; a cell
holds how many digests it got and their exclusive or.  Subtracting one sketch from
another cancels all common paragraphs.  A cell left with a single digest reveals it;
taking that digest out of its other cells reveals more, until the sketch is empty
and every differing digest is known.  If it gets stuck, there were too many
differences for the sketch, and the comparison is tried again with larger ones.

The larger sketches are dealt out over blocks of digests, so the work grows with
the text's length, not its square.  Everything is Spark SQL expressions.

Paragraphs are lines, cut after sentences too.  A sentence of more than ``LONG_CHARS``
characters is cut after its long words.  All cuts follow from the text around them,
so an edit changes the parts it touches and leaves the others alike.  Only a stretch
of so many characters without a long word before a space is cut by length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkkpi.llm.common import SPACE

# Cells in each of the three subtables of a fingerprint, and of those tried after it.
CELLS = 8
LARGER = (8, 16, 32, 64, 128)
# Differing digests that a block of a larger sketch should expect.
BLOCK_DIGESTS = 8
TURNS = 10
LONG_CHARS = 300

_ENDS = ".!?。！？"
_WITHIN = f"[^\\n{_ENDS}]"
# a whole sentence, the part of a longer one up to a long word, or what has neither
_PIECE = (
    f"(?:{_WITHIN}{{1,{LONG_CHARS}}}+(?!{_WITHIN})"
    f"|{_WITHIN}{{0,{LONG_CHARS}}}?[^{SPACE}{_ENDS}]{{8}}(?=[{SPACE}])"
    f"|{_WITHIN}{{1,{LONG_CHARS}}})[{_ENDS}{SPACE}]*"
)


def paragraph_digests(text: Column) -> Column:
    """The set of digests of a text's paragraphs: 48 bits of hash, then 16 bits that check them."""
    found = F.regexp_extract_all(text, F.lit(_PIECE), F.lit(0))
    # a text of marks alone is one part; bound by a lambda, the pattern runs once
    parts = F.transform(F.array(found), lambda p: F.when((F.size(p) == 0) & (text != ""), F.array(text)).otherwise(p))[0]

    def digest(part: Column) -> Column:
        high = F.xxhash64(part).bitwiseAND(F.lit(-65536))
        return high.bitwiseOR(F.xxhash64(high).bitwiseAND(F.lit(65535)))

    return F.array_distinct(F.transform(parts, digest))


def _build(digests: str, cells: int) -> str:
    """Sketch of an array of digests, as a SQL expression."""
    subtables = [
        f"""transform(sequence(0L, {cells - 1}L), c -> transform(array(filter({digests}, v ->
        (shiftright(v, {shift}) & {cells - 1}L) = c)), held ->
        struct(size(held) AS n, aggregate(held, 0L, (x, v) -> x ^ v) AS v))[0])"""
        for shift in (16, 32, 48)
    ]
    return f"concat({', '.join(subtables)})"


def sketch(digests: str) -> Column:
    """The fingerprint of the text whose paragraph digests are in column ``digests``: the cells' counts n and values v.

    Two plain arrays take a third of the space of an array of cells when fingerprints are shuffled.
    """
    return F.expr(f"transform(array({_build(digests, CELLS)}), s -> named_struct('n', s.n, 'v', s.v))[0]")


def _cells(fingerprint: str) -> str:
    return f"zip_with({fingerprint}.n, {fingerprint}.v, (n, v) -> named_struct('n', n, 'v', v))"


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text: for each cell two digits of its count and sixteen of its value."""
    return F.array_join(
        F.zip_with(
            fingerprint["n"],
            fingerprint["v"],
            lambda n, v: F.lower(F.concat(F.lpad(F.hex(n.bitwiseAND(F.lit(255))), 2, "0"), F.lpad(F.hex(v), 16, "0"))),
        ),
        "",
    )


def _peel(old: str, new: str, cells: int) -> str:
    """Subtract sketch ``new`` from ``old`` and recover the differing digests.

    Gives struct(gone, come), the numbers of digests only in the old and only in
    the new version, or null if the sketch gets stuck.
    """
    # several digests can look like one: its check bits and its place among the cells must both be right
    lone = f"""abs(c.n) = 1 AND (shiftright(c.v, 16 * (1 + i div {cells})) & {cells - 1}) = i % {cells}
        AND (c.v & 65535) = (xxhash64(c.v & -65536L) & 65535)"""
    left = f"""transform(s.cells, (c, i) -> aggregate(filter(s.lone, p ->
        (shiftright(p.v, 16 * (1 + i div {cells})) & {cells - 1}) = i % {cells}), c,
        (x, p) -> named_struct('n', x.n - p.n, 'v', x.v ^ p.v)))"""
    step = f"""named_struct('cells', t.cells, 'lone', array_distinct(filter(t.cells, (c, i) -> {lone})),
        'gone', s.gone + size(filter(s.lone, p -> p.n = 1)), 'come', s.come + size(filter(s.lone, p -> p.n = -1)))"""
    start = f"""transform(array(zip_with({old}, {new}, (a, b) -> named_struct('n', a.n - b.n, 'v', a.v ^ b.v))), d ->
        named_struct('cells', d, 'lone', array_distinct(filter(d, (c, i) -> {lone})), 'gone', 0, 'come', 0))[0]"""
    return f"""aggregate(sequence(1, {TURNS}), {start}, (s, turn) -> IF(size(s.lone) = 0, s,
        transform(array(named_struct('cells', {left})), t -> {step})[0]),
        s -> IF(exists(s.cells, c -> c.n != 0 OR c.v != 0), NULL, named_struct('gone', s.gone, 'come', s.come)))"""


def likeness(pairs: DataFrame, *keys: str) -> DataFrame:
    """``keys`` and ``near``: the share of all paragraphs that both versions hold, from 0 to 1.

    Each row of ``pairs`` has unique ``keys``, the paragraph digests ``old`` and
    ``new``, and their fingerprints ``old_sketch`` and ``new_sketch``.  Two empty
    texts are alike.  Pairs whose fingerprints differ too much go through larger
    sketches, block by block.
    """
    first = pairs.select(
        *keys,
        F.size("old").alias("n_old"),
        F.expr(_peel(_cells("old_sketch"), _cells("new_sketch"), CELLS)).alias("diff"),
        "old",
        "new",
    )
    blocks = f"greatest(1, (size(old) + size(new)) div {BLOCK_DIGESTS})"
    digests = f"""IF(diff IS NOT NULL, array(named_struct('block', 0L, 'side', 0, 'v', 0L)), concat(
        transform(old, v -> named_struct('block', pmod(xxhash64(v), {blocks}), 'side', 1, 'v', v)),
        transform(new, v -> named_struct('block', pmod(xxhash64(v), {blocks}), 'side', 2, 'v', v))))"""
    dealt = (
        first.select(*keys, "n_old", "diff", F.explode(F.expr(digests)).alias("d"))
        .groupBy(*keys, "n_old", "diff", "d.block")
        .agg(
            F.collect_list(F.expr("IF(d.side = 1, d.v, NULL)")).alias("old"),
            F.collect_list(F.expr("IF(d.side = 2, d.v, NULL)")).alias("new"),
        )
    )
    # more digests gone or come than there are means that several were taken for one
    sound = "d -> d.gone <= size(old) AND d.come <= size(new)"
    tries = [f"get(filter(array({_peel(_build('old', n), _build('new', n), n)}), {sound}), 0)" for n in LARGER]
    # two digests that share their cells in every size can't be told apart by a sketch
    exact = "named_struct('gone', size(array_except(old, new)), 'come', size(array_except(new, old)))"
    found = dealt.withColumn("diff", F.expr(f"coalesce(diff, {', '.join(tries)}, {exact})"))
    total = found.groupBy(*keys, "n_old").agg(F.sum("diff.gone").alias("gone"), F.sum("diff.come").alias("come"))
    union = F.col("n_old") + F.col("come")
    return total.select(*keys, F.when(union == 0, 1.0).otherwise((F.col("n_old") - F.col("gone")) / union).alias("near"))
