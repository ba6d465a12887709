"""Link join, hourly and daily signal-level KPIs, and the served rollups.

``link_join`` is the literal many-to-many equi-join of RF and radio facts.
``kpi_hourly`` computes the same maxima without materialising that join:
``MAX`` ignores duplicates, so the radio side is first reduced to one row per
join key.  Each RF row then finds one partner at most, and repeated rows and
files landed twice never multiply.  Both sides shuffle on the four join keys
only, so the join that follows needs no further exchange.

``kpi_daily`` is derived from the hourly rows: the daily maxima are the
maxima of the hourly maxima, and the deviation is recomputed from them (the
greatest hourly deviation would be wrong).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkkpi.feeds import KPI_COLUMNS
from linkkpi.functions import day_start, hour_start
from linkkpi.session import saved

JOIN_KEYS = ("DateTime_Key", "NeAlias", "Slot", "Port")
DIMENSIONS = ("NeAlias", "NeType")


def deviation(max_rx: Column, max_rf: Column) -> Column:
    """Signal-level deviation: |greatest MaxRxLevel| - |greatest RFInputPower|; may be negative."""
    return F.abs(max_rx) - F.abs(max_rf)


def _keys_present(df: DataFrame) -> DataFrame:
    cond = None
    for k in JOIN_KEYS:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def link_join(rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    """Every RF fact paired with every radio fact of equal time, element, slot and port.

    NULL keys never match.  NeType and RFInputPower come from the RF row,
    MaxRxLevel from the radio row.
    """
    rf = rf_facts.select(*JOIN_KEYS, "NeType", "RFInputPower")
    radio = radio_facts.select(*JOIN_KEYS, "MaxRxLevel")
    return rf.join(radio, list(JOIN_KEYS), "inner").select(
        "DateTime_Key", "NeAlias", "NeType", "Slot", "Port", "RFInputPower", "MaxRxLevel"
    )


def reduced_link_join(rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    """RF rows whose join key has a radio partner, each once, with the greatest MaxRxLevel of the key.

    Their maxima are those of the full join, for every group of whole keys and RF types.
    RF rows are not reduced: that would hold them in memory twice more, and hardly any share key and type.
    """
    keys = list(JOIN_KEYS)
    radio = (
        _keys_present(radio_facts.select(*keys, "MaxRxLevel"))
        # shuffled first, as a task that reads a large part of the facts can't hold all of its keys
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.max("MaxRxLevel").alias("MaxRxLevel"))
    )
    rf = _keys_present(rf_facts.select(*keys, "NeType", "RFInputPower")).repartition(*keys)
    return rf.join(radio, keys, "inner")


def _finish(grouped: DataFrame) -> DataFrame:
    return grouped.select(
        "DateTime_Key",
        "NeAlias",
        "NeType",
        "RFInputPower",
        "MaxRxLevel",
        deviation(F.col("MaxRxLevel"), F.col("RFInputPower")).alias("RSL_Deviation"),
    )


def kpi_hourly(rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    """One row per (hour, NeAlias, NeType) of joined readings, labelled correctly."""
    joined = reduced_link_join(rf_facts, radio_facts)
    return _finish(
        joined.groupBy(hour_start("DateTime_Key").alias("DateTime_Key"), "NeAlias", "NeType").agg(
            F.max("RFInputPower").alias("RFInputPower"), F.max("MaxRxLevel").alias("MaxRxLevel")
        )
    )


def kpi_hourly_with_new_facts(
    hourly: DataFrame, rf_facts: DataFrame, radio_facts: DataFrame, new_rf: DataFrame, new_radio: DataFrame
) -> DataFrame:
    """``kpi_hourly`` of all facts, from the ``hourly`` rows that the facts gave before the new ones came.

    Facts that are added can only raise a maximum.  So only the join keys of the new facts are
    joined again, with all facts that have them, and the old maxima stand for all other keys.
    ``rf_facts`` and ``radio_facts`` include the new facts.
    """
    keys = list(JOIN_KEYS)
    # stored first, so that Spark knows their size: when they are few, the other facts are not shuffled
    touched = saved(new_rf.select(*keys).union(new_radio.select(*keys)).distinct(), "new-keys")
    gained = kpi_hourly(*[
        facts.select(*keys, *rest).join(touched, keys, "left_semi")
        for facts, rest in ((rf_facts, ("NeType", "RFInputPower")), (radio_facts, ("MaxRxLevel",)))
    ])
    return _finish(
        hourly.select(*KPI_COLUMNS)
        .unionByName(gained)
        .groupBy("DateTime_Key", *DIMENSIONS)
        .agg(F.max("RFInputPower").alias("RFInputPower"), F.max("MaxRxLevel").alias("MaxRxLevel"))
    )


def with_pairs(hourly: DataFrame, rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    """Hourly KPI rows with ``pairs``, the number of ``link_join`` rows behind each.

    Both sides are counted per join key first, so the pairs are never made.
    """
    keys = list(JOIN_KEYS)
    radio = _keys_present(radio_facts).groupBy(*keys).agg(F.count(F.lit(1)).alias("_radio"))
    rf = _keys_present(rf_facts).groupBy(*keys, "NeType").agg(F.count(F.lit(1)).alias("_rf"))
    pairs = (
        rf.join(radio, keys)
        .groupBy(hour_start("DateTime_Key").alias("DateTime_Key"), "NeAlias", "NeType")
        .agg(F.sum(F.col("_rf") * F.col("_radio")).alias("pairs"))
    )
    return hourly.join(pairs, ["DateTime_Key", "NeAlias", "NeType"])


def kpi_daily_from_hourly(hourly: DataFrame) -> DataFrame:
    """Daily KPIs from correctly labelled hourly KPIs; the deviation is recomputed."""
    return _finish(
        hourly.groupBy(day_start("DateTime_Key").alias("DateTime_Key"), "NeAlias", "NeType").agg(
            F.max("RFInputPower").alias("RFInputPower"), F.max("MaxRxLevel").alias("MaxRxLevel")
        )
    )


def kpi_daily(rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    return kpi_daily_from_hourly(kpi_hourly(rf_facts, radio_facts))


def legacy_swap(kpis: DataFrame) -> DataFrame:
    """Exchange the two maxima, as the legacy KPI store labels them; the deviation is unchanged."""
    return kpis.select(
        "DateTime_Key",
        "NeAlias",
        "NeType",
        F.col("MaxRxLevel").alias("RFInputPower"),
        F.col("RFInputPower").alias("MaxRxLevel"),
        "RSL_Deviation",
    )


def rollup(kpis: DataFrame, by: str) -> DataFrame:
    """Serve a KPI table per (DateTime_Key, ``by``): the greatest of each stored column.

    ``by`` must be exactly ``'NeAlias'`` or ``'NeType'``; the other dimension
    is NULL.  The deviation is the greatest stored deviation, not one
    recomputed from the new maxima.
    """
    if by not in DIMENSIONS:
        raise ValueError(f"rollup dimension must be 'NeAlias' or 'NeType', not {by!r}")
    other = "NeType" if by == "NeAlias" else "NeAlias"
    grouped = kpis.groupBy("DateTime_Key", by).agg(
        F.max("RFInputPower").alias("RFInputPower"),
        F.max("MaxRxLevel").alias("MaxRxLevel"),
        F.max("RSL_Deviation").alias("RSL_Deviation"),
    )
    return grouped.withColumn(other, F.lit(None).cast("string")).select(*KPI_COLUMNS)


def kpi_records(rolled: DataFrame) -> DataFrame:
    """Six-field JSON records of a rollup, nulls written out, times without zone or fraction."""
    record = F.to_json(
        F.struct(*KPI_COLUMNS),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"},
    )
    return rolled.select("DateTime_Key", "NeAlias", record.alias("record"))


def unpaired_facts(rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    """Per day, element and feed: fact rows, and how many have no partner in the other feed.

    A fact's partner is a fact of the other feed with equal time, element,
    slot and port, exactly the pairing the KPIs are built from; these counts
    show where KPIs are missing readings.  A key with a NULL part never
    pairs.  Both feeds' rows are counted per join key in one aggregation
    (partial counts before the shuffle, so no key is hot), each feed read
    once; the per-key counts then roll up to (day, element).
    """
    keys = list(JOIN_KEYS)
    complete = F.col(keys[0]).isNotNull()
    for k in keys[1:]:
        complete = complete & F.col(k).isNotNull()
    both = rf_facts.select(*keys, F.lit(1).alias("_rf"), F.lit(0).alias("_radio")).unionByName(
        radio_facts.select(*keys, F.lit(0).alias("_rf"), F.lit(1).alias("_radio"))
    )
    per_key = both.groupBy(*keys).agg(F.sum("_rf").alias("_rf_rows"), F.sum("_radio").alias("_radio_rows"))
    paired = complete & (F.col("_rf_rows") > 0) & (F.col("_radio_rows") > 0)
    per_feed = per_key.select(
        F.to_date("DateTime_Key").alias("event_date"),
        "NeAlias",
        F.explode(
            F.array(
                F.struct(F.lit("radio").alias("feed"), F.col("_radio_rows").alias("rows")),
                F.struct(F.lit("rf").alias("feed"), F.col("_rf_rows").alias("rows")),
            )
        ).alias("_side"),
        paired.alias("_paired"),
    ).filter(F.col("_side.rows") > 0)
    return per_feed.groupBy("event_date", "NeAlias", F.col("_side.feed").alias("feed")).agg(
        F.sum("_side.rows").cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum(F.when(~F.col("_paired"), F.col("_side.rows"))), F.lit(0)).cast("bigint").alias("unpaired_rows"),
    )


def ne_type_conflicts(rf_facts: DataFrame, radio_facts: DataFrame) -> DataFrame:
    """Types that only one feed gives an element, in hours when both feeds report that element.

    KPI rows take NeType from the RF side, so an RF type the radio feed never
    reports for that element and hour makes a KPI row under a type of its
    own.  One row per (hour, element, type, feed) with the feed's fact rows
    of that type.  Counting is a partial aggregation per (hour, element,
    type); whether the other feed reports in that hour is a window over those
    aggregated rows, one per type, so no group grows with the data.
    """
    hour = hour_start("DateTime_Key").alias("DateTime_Key")
    both = rf_facts.select(hour, "NeAlias", "NeType", F.lit(1).alias("_rf"), F.lit(0).alias("_radio")).unionByName(
        radio_facts.select(hour, "NeAlias", "NeType", F.lit(0).alias("_rf"), F.lit(1).alias("_radio"))
    )
    per_type = both.groupBy("DateTime_Key", "NeAlias", "NeType").agg(
        F.sum("_rf").alias("rf_rows"), F.sum("_radio").alias("radio_rows")
    )
    element_hour = Window.partitionBy("DateTime_Key", "NeAlias")
    flagged = per_type.select(
        "*",
        F.sum("rf_rows").over(element_hour).alias("_rf_hour"),
        F.sum("radio_rows").over(element_hour).alias("_radio_hour"),
    ).filter((F.col("_rf_hour") > 0) & (F.col("_radio_hour") > 0))
    rf_only = flagged.filter(F.col("radio_rows") == 0).select(
        "DateTime_Key", "NeAlias", "NeType", F.lit("rf").alias("feed"), F.col("rf_rows").alias("rows")
    )
    radio_only = flagged.filter(F.col("rf_rows") == 0).select(
        "DateTime_Key", "NeAlias", "NeType", F.lit("radio").alias("feed"), F.col("radio_rows").alias("rows")
    )
    return rf_only.unionByName(radio_only)


def kpi_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """KPI rows that differ between two states of a KPI table: added, changed or removed.

    The measures are those of ``after``, null for removed rows.  Both states are counted
    per key in one aggregation, in which null keys and null measures are values like others.
    """
    keys, measures = list(KPI_COLUMNS[:3]), list(KPI_COLUMNS[3:])
    both = before.select(*KPI_COLUMNS, F.lit(False).alias("new")).union(after.select(*KPI_COLUMNS, F.lit(True).alias("new")))
    sides = both.groupBy(*keys).agg(
        F.bool_or("new").alias("is"),
        F.bool_or(~F.col("new")).alias("was"),
        *[F.max(F.when(F.col("new"), F.col(m))).alias(m) for m in measures],
        *[F.max(F.when(~F.col("new"), F.col(m))).alias(f"old_{m}") for m in measures],
    )
    differs = F.lit(False)
    for m in measures:
        differs = differs | ~F.col(m).eqNullSafe(F.col(f"old_{m}"))
    change = F.when(~F.col("was"), "added").when(~F.col("is"), "removed").when(differs, "changed")
    return sides.select(*keys, change.alias("change"), *measures).where("change IS NOT NULL")


def stale_deviations(snapshots: DataFrame, current: DataFrame) -> DataFrame:
    """KPI keys whose served deviation differs from the one all facts now give.

    ``snapshots`` holds every stored snapshot of a KPI table kept in append
    mode; the rollups serve the greatest stored deviation of a key, so a
    deviation that fell as later data arrived stays served.  ``current`` is
    the KPI table recomputed over all facts.  One row per key present in
    both whose values differ (NULLs equal), with the number of snapshots
    stored.  Both sides are one row per key after a partial aggregation, so
    the join is one-to-one.
    """
    keys = ["DateTime_Key", "NeAlias", "NeType"]
    served = snapshots.groupBy(*keys).agg(
        F.max("RSL_Deviation").alias("served_deviation"), F.count(F.lit(1)).alias("snapshots")
    )
    now = current.select(*keys, F.col("RSL_Deviation").alias("current_deviation"))
    return (
        served.join(now, keys, "inner")
        .filter(~F.col("served_deviation").eqNullSafe(F.col("current_deviation")))
        .select(*keys, "served_deviation", "current_deviation", "snapshots")
    )
