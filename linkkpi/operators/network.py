"""The state of the network behind the readings: elements, islands, outages, fades, drift and missing files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkkpi.feeds import FEEDS
from linkkpi.functions import datetime_key
from linkkpi.operators.components import components
from linkkpi.session import saved

QUARTERS_PER_DAY = 96
# Slopes and means this close to zero are rounding errors.
NEGLIGIBLE = 1e-9
# A percentile's place is off by at most one part in this many of a group's rows.
PERCENTILE_ACCURACY = 10_000


def _quarter_start(quarter: Column) -> Column:
    """The zone-less timestamp at which a quarter hour, numbered from 1970, starts."""
    day = F.floor(quarter / QUARTERS_PER_DAY).cast("int")
    minutes = F.pmod(quarter, F.lit(QUARTERS_PER_DAY)).cast("int") * 15
    return F.date_add(F.lit("1970-01-01").cast("date"), day).cast("timestamp_ntz") + F.make_dt_interval(mins=minutes)


def missing_feed_files(file_names: DataFrame) -> DataFrame:
    """Runs of quarter hours for which a source delivered no file of a feed.

    ``file_names`` has ``file_name``.  A name is a feed's prefix, ``_``, a date and time, the source
    (such as ``_oss00``, or nothing) and ``.txt``; other names are ignored.  A source owes one file of
    each feed for every quarter hour from the first to the last that any of its files covers.
    """
    parts = r"(?s)^({})_([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})_([0-9]{{2}})([0-9]{{2}})([0-9]{{2}})(.*)\.txt\z".format(
        "|".join(f.prefix for f in FEEDS)
    )
    part = [F.regexp_extract("file_name", parts, i) for i in range(9)]
    stamp = F.concat(F.concat_ws("-", *part[2:5]), F.lit(" "), F.concat_ws(":", *part[5:8]))
    feed = F.when(F.lit(False), F.lit(None))
    for f in FEEDS:
        feed = feed.when(part[1] == f.prefix, F.lit(f.name))
    at = F.col("_at")
    quarter = F.unix_date(F.to_date(at)) * QUARTERS_PER_DAY + F.hour(at) * 4 + F.floor(F.minute(at) / 15)
    covered = (
        file_names.select("file_name")
        .distinct()
        .select(feed.alias("feed"), part[8].alias("source"), datetime_key(stamp).alias("_at"))
        .where("_at IS NOT NULL")
        .select("feed", "source", quarter.cast("long").alias("quarter"))
        .distinct()
    )
    # a mark on each side of the source's span, so that every gap lies between two rows
    feeds = F.explode(F.array(*[F.lit(f.name) for f in FEEDS])).alias("feed")
    span = covered.groupBy("source").agg((F.min("quarter") - 1).alias("low"), (F.max("quarter") + 1).alias("high"))
    marks = span.select(feeds, "source", "low", "high").select(
        "feed", "source", F.explode(F.array("low", "high")).alias("quarter")
    )
    following = F.lead("quarter").over(Window.partitionBy("feed", "source").orderBy("quarter"))
    return (
        covered.unionByName(marks)
        .withColumn("next", following)
        .where("next - quarter > 1")
        .select(
            "feed",
            "source",
            _quarter_start(F.col("quarter") + 1).alias("gap_start"),
            _quarter_start(F.col("next") - 1).alias("gap_end"),
            (F.col("next") - F.col("quarter") - 1).alias("missing"),
        )
    )


def link_outages(radio_readings: DataFrame) -> DataFrame:
    """Each radio link's outages, from the first failure to the recovery.

    A link is healthy at a time when all its rows for that time say exactly ``-``.  The readings are
    reduced to one row for each link and time before they are put in order.
    """
    link = ["NeAlias", "Object"]
    status = F.col("FailureDescription")
    times = (
        radio_readings.select(*link, "FailureDescription", datetime_key("Time").alias("at"))
        .where("NeAlias IS NOT NULL AND Object IS NOT NULL AND at IS NOT NULL AND FailureDescription != ''")
        .groupBy(*link, "at")
        .agg(F.collect_set(F.when(status != "-", status)).alias("failures"))
        .withColumn("failing", F.size("failures") > 0)
    )
    earlier = Window.partitionBy(*link).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    recoveries = F.coalesce(F.count(F.when(~F.col("failing"), 1)).over(earlier), F.lit(0))
    failed_at = F.when(F.col("failing"), F.col("at"))
    # an outage and the recovery that ends it have the same number of recoveries before them
    return (
        times.withColumn("run", recoveries)
        .groupBy(*link, "run")
        .agg(
            F.min(failed_at).alias("started"),
            F.max(failed_at).alias("last_failed"),
            F.max(F.when(~F.col("failing"), F.col("at"))).alias("recovered"),
            F.count(failed_at).alias("times"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("failures")))).alias("statuses"),
        )
        .where("times > 0")
        .drop("run")
    )


def element_name(alias: Column | str) -> Column:
    """What all spellings of an element's alias have in common: no upper case, no white space at the ends."""
    return F.lower(F.regexp_replace(alias, r"(?U)^\s+|\s+\z", ""))


def element_register(readings: DataFrame) -> DataFrame:
    """Every spelling of an element's alias with its element, usual type and time in service.

    ``readings`` has NeAlias, NeType and Time of both feeds.  Spellings that differ only in case or in
    white space at the ends name one element, which takes its most frequent spelling.  The readings are
    reduced to one row for each spelling and type before the elements are compared.
    """
    at = datetime_key("Time")
    spellings = (
        readings.where("NeAlias IS NOT NULL")
        .groupBy("NeAlias", "NeType")
        .agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first"), F.max(at).alias("last"))
        .withColumn("name", element_name("NeAlias"))
        .repartition("name")
    )
    whole = Window.partitionBy("name")
    counted = spellings.select(
        "*",
        F.sum("n").over(Window.partitionBy("name", "NeAlias")).alias("rows"),
        F.sum("n").over(Window.partitionBy("name", "NeType")).alias("type_rows"),
    )
    # the least of (-rows, text) has the most rows, and the smaller text in a tie
    usual = F.min(F.struct(-F.col("rows"), F.col("NeAlias").alias("text"))).over(whole)
    usual_type = F.min(
        F.when(F.col("NeType").isNotNull(), F.struct(-F.col("type_rows"), F.col("NeType").alias("text")))
    ).over(whole)
    return counted.select(
        "NeAlias",
        usual["text"].alias("element"),
        usual_type["text"].alias("NeType"),
        "rows",
        F.min("first").over(whole).alias("first_time"),
        F.max("last").over(whole).alias("last_time"),
    ).distinct()


def link_ends(links: DataFrame) -> DataFrame:
    """The terminals (``end``) of each element's links: its own, and with ``far`` those at their other ends."""
    near = F.struct(F.col("TID").alias("end"), F.lit(False).alias("far"))
    far = F.struct(F.col("FarEndTID").alias("end"), F.lit(True).alias("far"))
    return links.select("element", F.explode(F.array(near, far)).alias("e")).select("element", "e.end", "e.far").distinct()


def islands(ends: DataFrame) -> DataFrame:
    """The island of each element in ``ends``, a stored table as ``link_ends`` gives it.

    Elements that meet at a terminal are linked to the smallest of them there, so a hub gives links in
    proportion to its size.
    """
    met = (
        ends.where("end != ''")
        .groupBy("end")
        .agg(F.min("element").alias("least"), F.bool_or("far").alias("as_far"), F.bool_or(~F.col("far")).alias("as_near"))
        .where("as_far AND as_near")
    )
    groups = components(ends.join(met, "end").select(F.col("element").alias("a"), F.col("least").alias("b")))
    elements = ends.select("element").distinct()
    placed = elements.join(groups, elements["element"] == groups["node"], "left").select(
        "element", F.coalesce("component", "element").alias("island")
    )
    return placed.join(placed.groupBy("island").agg(F.count(F.lit(1)).alias("size")), "island").select(
        "element", "island", "size"
    )


def network_islands(radio_facts: DataFrame, register: DataFrame) -> DataFrame:
    """The island of each element with radio facts: all elements it reaches through radio links.

    Two elements are linked when the far end of one is a terminal of the other.
    """
    links = radio_facts.select("NeAlias", "TID", "FarEndTID").distinct()
    return islands(saved(link_ends(links.join(register.select("NeAlias", "element"), "NeAlias")), "link-ends"))


def settled(value: Column) -> Column:
    """``value``, or 0 where it is only a rounding error."""
    return F.when(F.abs(value) <= NEGLIGIBLE, F.lit(0.0)).otherwise(value)


def hop_level_balance(radio_facts: DataFrame) -> DataFrame:
    """How far the received level at one end of a radio hop lies above that at the other end.

    A terminal's level at a time is the greatest that any of its rows has then.  A fault that
    weakens one direction only moves the mean difference away from zero.  The readings are
    reduced to one row for each hop and time before the two ends meet.
    """
    at = ["TID", "DateTime_Key"]
    near = (
        radio_facts.where("TID IS NOT NULL AND DateTime_Key IS NOT NULL")
        .groupBy(*at, "FarEndTID")
        .agg(F.max("MaxRxLevel").alias("level"))
        .withColumn("level", F.max("level").over(Window.partitionBy(*at)))
    )
    far = near.where("level IS NOT NULL").groupBy(F.col("TID").alias("FarEndTID"), "DateTime_Key").agg(F.max("level").alias("far"))
    difference = F.col("level") - F.col("far")
    return (
        near.where("TID != '' AND FarEndTID != '' AND TID != FarEndTID")
        .join(far, ["FarEndTID", "DateTime_Key"])
        .groupBy("TID", "FarEndTID")
        .agg(
            F.count(F.lit(1)).alias("times"),
            settled(F.avg(difference)).alias("mean_difference"),
            settled(F.min(difference)).alias("min_difference"),
            settled(F.max(difference)).alias("max_difference"),
        )
    )


def deviation_trend(daily: DataFrame) -> DataFrame:
    """How each element's daily signal deviation drifts: its mean, and its slope in dB a day by least squares."""
    day = F.to_date("DateTime_Key")
    return (
        daily.groupBy("NeAlias", "NeType")
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            settled(F.avg("RSL_Deviation")).alias("mean_deviation"),
            settled(F.regr_slope("RSL_Deviation", F.unix_date(day).cast("double"))).alias("slope"),
        )
        .where("days >= 2")
    )


def fade_profile(radio_facts: DataFrame) -> DataFrame:
    """How far each slot's received level falls below its usual level: the median, the lowest 1%, and their distance.

    The levels come from mergeable sketches of bounded size, so a slot with many readings is not sorted.
    """
    levels = F.percentile_approx("MaxRxLevel", [0.5, 0.01], PERCENTILE_ACCURACY)
    return (
        radio_facts.groupBy("NeAlias", "Slot", "Port")
        .agg(F.count(F.lit(1)).alias("readings"), levels.alias("levels"))
        .select(
            "NeAlias",
            "Slot",
            "Port",
            "readings",
            F.col("levels")[0].alias("median_level"),
            F.col("levels")[1].alias("low_level"),
            (F.col("levels")[0] - F.col("levels")[1]).alias("fade_depth"),
        )
    )
