"""Per-value reports: what each feed rule does to each distinct input value.

They let an operator see, over whole landed tables, which FailureDescription
values the radio feed keeps, which FarEndTID values the RF feed drops, how
every Object parses and which surrogate key every element gets.  Each is a
``distinct`` or ``groupBy`` with map-side partial aggregation, so a value
carried by a third of all rows costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkkpi.functions import (
    datetime_key,
    network_sid,
    radio_far_end_tid,
    radio_keep,
    radio_link,
    radio_port,
    radio_slots,
    radio_tid,
    rf_keep,
    rf_port,
    rf_slot,
)


def radio_filter_report(radio_readings: DataFrame) -> DataFrame:
    """One row per FailureDescription (NULL is one value): kept, and how many rows carry it."""
    return (
        radio_readings.groupBy("FailureDescription")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("FailureDescription", radio_keep("FailureDescription").alias("kept"), "rows")
    )


def rf_filter_report(rf_readings: DataFrame) -> DataFrame:
    """One row per FarEndTID (NULL is one value): kept, and how many rows carry it."""
    return (
        rf_readings.groupBy("FarEndTID")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select("FarEndTID", rf_keep("FarEndTID").alias("kept"), "rows")
    )


def _distinct_objects(readings: DataFrame) -> DataFrame:
    return readings.select("Object").filter(F.col("Object").isNotNull()).distinct()


def radio_link_report(radio_readings: DataFrame) -> DataFrame:
    return _distinct_objects(radio_readings).select("Object", radio_link("Object").alias("Link"))


def radio_tid_report(radio_readings: DataFrame) -> DataFrame:
    return _distinct_objects(radio_readings).select("Object", radio_tid("Object").alias("TID"))


def radio_far_end_tid_report(radio_readings: DataFrame) -> DataFrame:
    return _distinct_objects(radio_readings).select("Object", radio_far_end_tid("Object").alias("FarEndTID"))


def radio_slot_report(radio_readings: DataFrame) -> DataFrame:
    """One row per slot of each distinct parsable Object, numbered from 1, with the link's port."""
    links = radio_link_report(radio_readings).filter(F.col("Link").isNotNull())
    return links.select(
        "Object",
        F.posexplode(radio_slots("Link")).alias("_pos", "Slot"),
        radio_port("Link").alias("Port"),
    ).select("Object", (F.col("_pos") + 1).cast("int").alias("slot_pos"), "Slot", "Port")


def rf_slot_port_report(rf_readings: DataFrame) -> DataFrame:
    return _distinct_objects(rf_readings).select(
        "Object", rf_slot("Object").alias("Slot"), rf_port("Object").alias("Port")
    )


def network_sid_report(*readings: DataFrame) -> DataFrame:
    """One row per distinct (NeAlias, NeType) with both set, over all given tables."""
    pairs = None
    for df in readings:
        part = df.select("NeAlias", "NeType")
        pairs = part if pairs is None else pairs.unionByName(part)
    return (
        pairs.filter(F.col("NeAlias").isNotNull() & F.col("NeType").isNotNull())
        .distinct()
        .select("NeAlias", "NeType", network_sid("NeAlias", "NeType").alias("Network_SID"))
    )


def datetime_key_report(*readings: DataFrame) -> DataFrame:
    """One row per distinct non-NULL Time text over all given tables, with its parsed key."""
    times = None
    for df in readings:
        part = df.select("Time")
        times = part if times is None else times.unionByName(part)
    return (
        times.filter(F.col("Time").isNotNull())
        .distinct()
        .select("Time", datetime_key("Time").alias("DateTime_Key"))
    )
