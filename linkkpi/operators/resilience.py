"""How well the radio network holds together: elements that split it when lost, and elements that outages cut off."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkkpi.operators.components import components
from linkkpi.operators.network import islands, link_ends
from linkkpi.session import saved

# An island's joins are spread over this many keys before each is repeated for the island's days.
SPREAD = 64


def radio_links(radio_facts: DataFrame, register: DataFrame) -> DataFrame:
    """Each element's radio links with the terminals at both ends, once each."""
    links = radio_facts.select("NeAlias", "Object", "TID", "FarEndTID").distinct()
    return links.join(register.select("NeAlias", "element"), "NeAlias").drop("NeAlias").distinct()


# -- elements whose loss splits their island ---------------------------------------------


def element_pairs(ends: DataFrame) -> DataFrame:
    """Pairs (a, b) of linked elements, both ways round, that split where the whole network does.

    Where several elements meet several others at one terminal, no single loss parts those that remain.
    Two of them, each paired with all the rest, have the same property with far fewer pairs.
    """
    far, near = F.when(F.col("far"), F.col("element")), F.when(~F.col("far"), F.col("element"))
    met = (
        ends.where("end != ''")
        .groupBy("end")
        .agg(F.min(far).alias("f1"), F.max(far).alias("f2"), F.min(near).alias("n1"), F.max(near).alias("n2"))
        .where("f1 IS NOT NULL AND n1 IS NOT NULL")
        .select("end", F.explode(F.expr("IF(n1 = n2, array(n1), array(f1, f2))")).alias("b"))
    )
    pairs = ends.join(met, "end").where("element != b").select(F.col("element").alias("a"), "b")
    return pairs.union(pairs.select("b", "a")).distinct()


def _levels(pairs: DataFrame, roots: DataFrame) -> list[DataFrame]:
    """The elements (node, parent) by their distance from the root of their island, one stored table for each distance."""
    levels = [saved(roots.select(F.col("island").alias("node"), F.lit(None).cast("string").alias("parent")).distinct(), "level")]
    while not levels[-1].isEmpty():
        # a neighbour is at most one step nearer to the root
        known = reduce(DataFrame.union, levels[-2:]).select("node")
        found = pairs.join(levels[-1].select(F.col("node").alias("a")), "a").groupBy(F.col("b").alias("node"))
        levels.append(saved(found.agg(F.min("a").alias("parent")).join(known, "node", "left_anti"), "level"))
    return levels[:-1]


def single_points_of_failure(links: DataFrame) -> DataFrame:
    """The elements whose loss splits their island, with the pieces it leaves and the elements cut off.

    ``links`` is as ``radio_links`` gives it.  A tree of shortest paths spans each island.  Every link
    outside the tree closes a ring with it, and the elements of a ring don't need each other to stay
    connected.  Rings that share a tree link form one block; an element in several blocks splits them.
    The rings are followed towards the root, one distance at a time for the whole network, so the number
    of steps is that of the hops from an island's first element to its farthest.
    """
    ends = saved(link_ends(links), "link-ends")
    placed = saved(islands(ends).where("size > 2"), "islands")
    pairs = saved(element_pairs(ends).join(placed.select(F.col("element").alias("a")), "a", "left_semi"), "pairs")
    levels = _levels(pairs, placed)
    if not levels:  # no island is large enough to be split
        return placed.selectExpr("*", "0L AS pieces", "0L AS cut_off")
    tree = saved(
        reduce(DataFrame.union, [level.withColumn("depth", F.lit(d)) for d, level in enumerate(levels)]), "tree"
    )

    # links outside the tree, the farther end first; a tree link is named by its farther end
    outside = (
        pairs.join(tree.toDF("a", "pa", "da"), "a")
        .join(tree.toDF("b", "pb", "db"), "b")
        .where("(da > db OR da = db AND a < b) AND NOT pa <=> b")
    )
    outside = saved(outside.select("a", "b", "pa", "da", "db"), "ring-links")
    uneven = F.col("da") > F.col("db")
    same_block = [outside.select("a", "b"), outside.where(uneven).select("a", F.col("pa").alias("b"))]
    # both ends at one distance from the root
    level_pairs = outside.select(F.when(uneven, F.col("pa")).otherwise(F.col("a")).alias("a"), "b", F.col("db").alias("depth"))

    sizes, lifted = [], None
    for depth in range(len(levels) - 1, 0, -1):
        level = levels[depth]
        below = sizes[-1].groupBy(F.col("parent").alias("node")).agg(F.sum("under").alias("n")) if sizes else None
        under = F.lit(1).cast("long")
        if below is not None:
            level, under = level.join(below, "node", "left"), F.coalesce("n", F.lit(0)) + 1
        sizes.append(saved(level.select("node", "parent", under.alias("under")), "subtrees"))

        rings = level_pairs.where(F.col("depth") == depth).select("a", "b")
        if lifted is not None:
            rings = rings.union(lifted.select(F.least("pa", "pb"), F.greatest("pa", "pb")))
        parents = levels[depth].select("node", "parent")
        lifted = saved(
            rings.distinct()
            .join(parents.toDF("a", "pa"), "a")
            .join(parents.toDF("b", "pb"), "b")
            .where("pa != pb"),
            "rings",
        )
        same_block += [lifted.select("a", "pa"), lifted.select("b", "pb")]

    blocks = components(reduce(DataFrame.union, same_block).toDF("a", "b"))
    placed_nodes = (
        reduce(DataFrame.union, sizes)
        .join(blocks, "node", "left")
        .select("node", "parent", "under", F.coalesce("component", "node").alias("block"))
    )
    placed_nodes = saved(placed_nodes, "blocks")
    own = placed_nodes.select(F.col("node").alias("element"), F.col("block").alias("own"))
    apart = (
        placed_nodes.groupBy(F.col("parent").alias("element"), "block")
        .agg(F.sum("under").alias("part"))
        .join(own, "element", "left")
        .where("own IS NULL OR own != block")
        .groupBy("element")
        .agg(F.count(F.lit(1)).alias("parts"), F.sum("part").alias("below"), F.max("part").alias("largest"))
    )
    others = F.col("size") - 1
    above = others - F.col("below")
    return (
        apart.join(placed, "element")
        .select(
            "element",
            "island",
            "size",
            (F.col("parts") + (above > 0).cast("long")).alias("pieces"),
            (others - F.greatest("largest", above)).alias("cut_off"),
        )
        .where("pieces > 1")
    )


# -- elements that outages cut off ----------------------------------------------------------


def _all_down(spells: DataFrame, members: DataFrame, keys: list[str]) -> DataFrame:
    """When all ``members`` of a key are down at once; a member's ``spells`` (start, stop) don't overlap."""
    change = F.explode(
        F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("n")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("n")))
    )
    in_order = Window.partitionBy(*keys).orderBy("at")
    return (
        spells.select(*keys, change.alias("c"))
        .where("c.at IS NOT NULL")
        .groupBy(*keys, "c.at")
        .agg(F.sum("c.n").alias("n"))
        .where("n != 0")
        .select(*keys, F.col("at").alias("start"), F.lead("at").over(in_order).alias("stop"), F.sum("n").over(in_order).alias("down"))
        .join(members.groupBy(*keys).agg(F.count(F.lit(1)).alias("members")), keys)
        .where("down = members")
        .select(*keys, "start", "stop")
    )


def outage_reach(links: DataFrame, outages: DataFrame) -> DataFrame:
    """The stretches of time in which link outages cut an element off from the main part of its island.

    ``links`` is as ``radio_links`` gives it; ``outages`` has element, Object, started and recovered.  The
    main part is the connected part with most elements, or of those the one with the smallest name.

    While one of an element's links to a terminal is up, the element is joined to the terminal's first owner;
    any other owners are joined to the first while any link to the terminal is up.  Joins that hold for a
    whole day are merged once for that day.  Each moment at which something changes then looks only at the
    joins that fail on its day.  As there is a row for each of them and moment, elements go by numbers, in
    the order of their names.
    """
    links = saved(links, "links")
    placed = saved(islands(saved(link_ends(links), "link-ends")).where("size > 1"), "islands")
    owners = links.where("TID != ''").select(F.col("TID").alias("end"), "element").distinct()
    to_end = links.where("FarEndTID != ''").select("element", "Object", F.col("FarEndTID").alias("end")).distinct()
    to_end = saved(to_end.join(owners, "end", "left_semi"), "far-ends")
    reaching = to_end.select("element", "end").distinct()
    first = owners.groupBy("end").agg(F.min("element").alias("first"))
    others = owners.join(reaching, "end", "left_semi").join(first, "end").where("element != first").select("element", "end")

    spells = to_end.join(outages, ["element", "Object"]).withColumnsRenamed({"started": "start", "recovered": "stop"})
    far_down = saved(_all_down(spells, to_end, ["element", "end"]), "down")
    others_down = _all_down(far_down, reaching, ["end"]).join(others, "end")

    numbers = saved(placed.select("element").orderBy("element").withColumn("n", F.monotonically_increasing_id()), "numbers")
    elements = placed.join(numbers.toDF("element", "a"), "element").join(numbers.toDF("island", "i"), "island")
    elements = saved(elements.select("element", "a", F.col("i").alias("island")), "elements")
    ties = reaching.withColumn("owner", F.lit(False)).unionByName(others.withColumn("owner", F.lit(True)))
    ties = ties.join(first, "end").join(elements, "element").join(numbers.toDF("first", "b"), "first")
    ties = saved(ties.withColumn("tie", F.monotonically_increasing_id()), "ties")
    down = far_down.withColumn("owner", F.lit(False)).unionByName(others_down.withColumn("owner", F.lit(True)))
    down = saved(down.join(ties, ["element", "end", "owner"]).select("tie", "island", "start", "stop"), "ties-down")
    ties = ties.where("a != b").select("tie", "island", "a", "b")

    # nothing changes after the last moment, so what is down then stays down
    last = F.lit(down.agg(F.max(F.greatest("start", "stop"))).first()[0]).cast("timestamp_ntz")
    midnight = F.date_add("day", 1).cast("timestamp_ntz")
    pieces = (
        down.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(F.coalesce("stop", last)))))
        .withColumn("start", F.greatest("start", F.col("day").cast("timestamp_ntz")))
        .withColumn("stop", F.least("stop", midnight))
        .where("start < stop")
    )
    pieces = saved(pieces, "days-down")
    moments = (
        pieces.select("island", "day", F.explode(F.array("start", "stop")).alias("at"))
        .distinct()
        .where(F.col("at") < midnight)
        .withColumn("next", F.lead("at").over(Window.partitionBy("island", "day").orderBy("at")))
        .withColumn("next", F.coalesce("next", F.when(F.col("day") < F.to_date(last), midnight)))
    )
    moments = saved(moments, "moments")

    keys = F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("key")
    days = pieces.select("island", "day").distinct().select("*", keys)

    def each_day(rows: DataFrame, spread_by: str) -> DataFrame:
        key = F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)).cast("int")
        return rows.withColumn("key", key).join(days, ["island", "key"]).drop("key")

    holding = each_day(ties, "tie").join(pieces, ["tie", "day"], "left_anti")
    merged = saved(components(holding.select("day", "a", "b"), "day"), "merged")

    def group_of(rows: DataFrame, node: str, name: str) -> DataFrame:
        """``rows`` with the number of what ``node`` is merged into on its day."""
        found = merged.select("day", F.col("node").alias(node), F.col("component").alias("_group"))
        return rows.join(found, ["day", node], "left").withColumn(name, F.coalesce("_group", node)).drop("_group")

    # a join's failures of one day are few
    failing = pieces.groupBy("tie", "day").agg(F.collect_list(F.struct("start", "stop")).alias("failures"))
    failing = group_of(group_of(failing.join(ties, "tie"), "a", "ga"), "b", "gb").where("ga != gb")
    up = failing.join(moments, ["island", "day"]).where("NOT exists(failures, f -> f.start <= at AND at < f.stop)")
    joined = components(up.select("at", F.col("ga").alias("a"), F.col("gb").alias("b")), "at")

    members = saved(group_of(each_day(elements, "a"), "a", "group"), "members")
    parts = (
        members.groupBy("island", "day", "group")
        .agg(F.count(F.lit(1)).alias("n"), F.min("a").alias("least"))
        .join(moments, ["island", "day"])
        .join(joined.withColumnRenamed("node", "group"), ["at", "group"], "left")
        .withColumn("part", F.coalesce("component", "group"))
    )
    parts = saved(parts.select("island", "day", "at", "next", "group", "part", "n", "least"), "parts")
    main = (
        parts.groupBy("island", "at", "part")
        .agg(F.sum("n").alias("n"), F.min("least").alias("least"))
        .groupBy("island", "at")
        .agg(F.min(F.struct(-F.col("n"), "least", "part")).alias("main"))
    )
    cut = parts.join(main, ["island", "at"]).where("part != main.part").join(members, ["island", "day", "group"])

    in_order = Window.partitionBy("element").orderBy("at")
    begins = ~F.lag("next").over(in_order).eqNullSafe(F.col("at"))
    return (
        cut.select("element", "at", "next")
        .withColumn("begins", begins.cast("long"))
        .withColumn("stretch", F.sum("begins").over(in_order))
        .groupBy("element", "stretch")
        .agg(F.min("at").alias("cut_from"), F.max_by("next", "at").alias("cut_until"))
        .drop("stretch")
    )
