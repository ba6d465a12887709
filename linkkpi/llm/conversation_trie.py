"""The prefix tree of conversations: which ones begin alike, and how much text they share.

A node stands for a beginning: the first so many turns, by role and text.  Every
beginning has a digest, a running combination of its turns' hashes and places.
Conversations are first grouped by their beginnings at the ends of blocks of ``BLOCK``
turns.  Only where blocks with the same start go different ways are the beginnings
within them compared turn by turn.  Elsewhere all members of a block pass through each
of its nodes, so one row stands for the whole run of nodes.

What a subtree holds is added up over its member conversations, without walking the
tree.  Each node belongs to the smallest conversation through it.  The nodes of one
conversation are then the last part of its path, and any subtree that meets them
either holds them all or begins within that part.

Only hashes and lengths are shuffled, never texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkkpi.session import saved

BLOCK = 4

_ROOT = "named_struct('a', 0L, 'b', 0L)"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns in order, each with the digests before and after it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"),
        "turn",
        F.xxhash64(role, text).alias("h1"),
        F.xxhash64(F.lit(1), role, text).alias("h2"),
        F.length(text).cast("long").alias("chars"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("turn", "h1", "h2")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        hashed.withColumn("depth", F.row_number().over(order).cast("long"))
        .withColumn(
            "after",
            F.struct(
                F.bit_xor(F.xxhash64("depth", "h1")).over(so_far).alias("a"),
                F.bit_xor(F.xxhash64("depth", "h2")).over(so_far).alias("b"),
            ),
        )
        .withColumn("before", F.coalesce(F.lag("after").over(order), F.expr(_ROOT)))
        .withColumn("skipped", F.sum("chars").over(so_far) - F.col("chars"))
        .withColumn("all_chars", F.sum("chars").over(whole))
        .withColumn("all_turns", F.count(F.lit(1)).over(whole))
    )
    return placed.groupBy("conv_id", F.expr(f"(depth - 1) div {BLOCK}").alias("block"), "all_chars", "all_turns").agg(
        F.array_sort(F.collect_list(F.struct("depth", "skipped", "before", "after"))).alias("turns")
    )


def _runs(blocks: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's path as runs of nodes that the same conversations pass through."""
    blocks = blocks.withColumn("start", F.col("turns")[0]["before"]).withColumn("end", F.element_at("turns", -1)["after"])
    later = blocks.where("block > 0")
    forks = later.groupBy("start").agg((F.min("end") != F.max("end")).alias("fork")).where("fork")
    # all first blocks have the same start, so they need no look-up
    split = later.join(forks, "start", "left").unionByName(blocks.where("block = 0").withColumn("fork", F.lit(True)))
    runs = split.select(
        "conv_id",
        "all_chars",
        "all_turns",
        F.explode(F.expr("IF(fork, transform(turns, t -> array(t)), array(turns))")).alias("run"),
    )
    root = f"array(named_struct('depth', 0L, 'skipped', 0L, 'before', CAST(NULL AS struct<a:bigint,b:bigint>), 'after', {_ROOT}))"
    members = blocks.where("block = 0").select("conv_id", "all_chars", "all_turns", F.expr(root).alias("run"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        turnless = ids.join(members.select("conv_id"), "conv_id", "left_anti")
        members = members.unionByName(
            turnless.select("conv_id", F.lit(0).cast("long").alias("all_chars"), F.lit(0).cast("long").alias("all_turns"), F.expr(root).alias("run"))
        )
    return runs.unionByName(members).select(
        "conv_id",
        "all_chars",
        "run",
        F.element_at("run", -1)["after"].alias("node"),
        (F.element_at("run", -1)["depth"] == F.col("all_turns")).cast("int").alias("ends"),
    )


def _digests_of_ends(runs: DataFrame) -> DataFrame:
    """``node`` and the digest of the ids, ascending and joined by commas, of the conversations that end there.

    A digest of many ids is one chain, so a node's ids pass through one task, as a
    sorted stream that is never held whole.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for a, b, conv_id in zip(batch["a"].tolist(), batch["b"].tolist(), batch["conv_id"].tolist()):
                if (a, b) == node:
                    digest.update(b",%d" % conv_id)
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(b"%d" % conv_id)
            yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    ends = runs.where("ends = 1").select("node.a", "node.b", "conv_id")
    found = ends.repartition("a", "b").sortWithinPartitions("a", "b", "conv_id").mapInPandas(run, "a long, b long, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest conversation with this beginning and ``depth`` its number
    of turns; ``parent_conv_id`` is that of the beginning one turn shorter.  ``n_convs``
    counts the conversations with this beginning, ``n_children`` its continuations by
    one turn, and ``n_leaves`` those beginnings under it, itself included, that none
    continues.  ``saved_tokens`` is what storing shared turns once saves under it, in
    characters.  ``ends_sha256`` is a digest of the conversations that end here.

    Turns are ordered by number, null first, and by hash where numbers are equal.  Null
    roles and texts are like empty ones.  Rows without a conv_id are left out.
    ``conversations`` may name more conv_ids, which have no turns and end at the root.
    Without any conversation there are no rows.
    """
    runs = saved(_runs(saved(_blocks(turns), "blocks"), conversations), "runs")
    skipped = F.col("run")[0]["skipped"]
    # the part of each conversation's path that no smaller one passes through
    own = (
        runs.withColumn("skipped", skipped)
        .groupBy("node", "skipped")
        .agg(F.min("conv_id").alias("conv_id"), (F.sum("ends") == F.count(F.lit(1))).cast("int").alias("leaf"))
        .groupBy("conv_id")
        .agg(F.min("skipped").alias("own_from"), F.max("leaf").alias("leaf"))
    )
    nodes = saved(
        runs.join(own, "conv_id", "left")
        .groupBy("node", "run")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count(F.lit(1)).alias("n_convs"),
            F.sum("leaf").alias("n_leaves"),
            # all members' texts, less each node's text once; the smallest member's part begins first
            (F.sum("all_chars") - F.sum(F.col("all_chars") - F.col("own_from")) - F.min("own_from")).alias("shared"),
        ),
        "nodes",
    )
    before = F.col("run")[0]["before"]
    children = nodes.groupBy(before.alias("node")).agg(F.count(F.lit(1)).alias("children"))
    parents = nodes.select(F.col("node").alias("before"), F.col("conv_id").alias("parent"))
    return (
        nodes.join(children, "node", "left")
        .join(_digests_of_ends(runs), "node", "left")
        .withColumn("before", before)
        .join(parents, "before", "left")
        .select("*", F.posexplode("run").alias("i", "at"))
        .withColumn("last", F.col("i") == F.size("run") - 1)
        .select(
            "conv_id",
            "at.depth",
            F.when(F.col("i") == 0, F.col("parent")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs",
            F.when(F.col("last"), F.coalesce("children", F.lit(0))).otherwise(1).cast("long").alias("n_children"),
            "n_leaves",
            (F.col("shared") - (F.col("n_convs") - 1) * F.col("at.skipped")).alias("saved_tokens"),
            F.when(F.col("last"), F.coalesce("ends_sha256", F.lit(_NO_ENDS))).otherwise(_NO_ENDS).alias("ends_sha256"),
        )
    )
