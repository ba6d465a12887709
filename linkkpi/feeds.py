"""Declarations of the two radio-link performance feeds.

A feed is data, not code: how its files are named, which header columns it
needs, which it drops from the staging export, which column is its measure and
which columns its landed readings carry.  The transforms in
``linkkpi.operators.facts`` read these declarations.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    name: str
    prefix: str
    required: tuple[str, ...]
    dropped: tuple[str, ...]
    measure: str
    reading_columns: tuple[str, ...]
    derived: tuple[str, ...]
    fact_columns: tuple[str, ...]

    def matches(self, file_name: str) -> bool:
        return file_name.startswith(self.prefix) and file_name.endswith(".txt")


RADIO = Feed(
    name="radio",
    prefix="SOEM1_TN_RADIO_LINK_POWER",
    required=("Time", "NeAlias", "NeType", "FailureDescription", "Object"),
    dropped=("NodeName", "Position", "IdLogNum"),
    measure="MaxRxLevel",
    reading_columns=(
        "NodeName", "Object", "Time", "NeAlias", "NeType", "Position",
        "MaxRxLevel", "IdLogNum", "FailureDescription",
    ),
    derived=("Link", "TID", "FarEndTID", "Slot", "Port"),
    fact_columns=(
        "Network_SID", "DateTime_Key", "Object", "Time", "NeAlias", "NeType",
        "MaxRxLevel", "FailureDescription", "Link", "TID", "FarEndTID", "Slot", "Port",
    ),
)

RF = Feed(
    name="rf",
    prefix="SOEM1_TN_RFInputPower",
    required=("Time", "NeAlias", "NeType", "Object"),
    dropped=("Position", "MeanRxLevel1m", "IdLogNum", "FailureDescription"),
    measure="RFInputPower",
    reading_columns=(
        "NodeName", "Object", "Time", "NeAlias", "NeType", "Position",
        "RFInputPower", "MeanRxLevel1m", "FarEndTID", "IdLogNum", "FailureDescription",
    ),
    derived=("Slot", "Port"),
    fact_columns=(
        "Network_SID", "DateTime_Key", "NodeName", "Object", "Time", "NeAlias", "NeType",
        "RFInputPower", "FarEndTID", "Slot", "Port",
    ),
)

FEEDS = (RADIO, RF)

# Columns of every KPI table and of every rollup served from one.
KPI_COLUMNS = ("DateTime_Key", "NeAlias", "NeType", "RFInputPower", "MaxRxLevel", "RSL_Deviation")


def feed_named(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name:
            return feed
    raise ValueError(f"unknown feed {name!r}")
