"""Row filters of the two feeds, as boolean columns that are never NULL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RF feed marks a reading without a far end with this sentinel.
RF_SENTINEL_PATTERN = r"(?U)^\s*----\s*$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def radio_keep(failure_description: Column | str = "FailureDescription") -> Column:
    """The radio feed keeps a row whose FailureDescription contains ``-`` anywhere.

    ``-`` and ``link-down`` stay; ``timeout``, ``''`` and NULL go.
    """
    return F.coalesce(_c(failure_description).contains("-"), F.lit(False))


def rf_keep(far_end_tid: Column | str = "FarEndTID") -> Column:
    """The RF feed drops a row whose FarEndTID, trimmed of any Unicode white space, is ``----``.

    ``(?U)`` makes ``\\s`` match every Unicode white-space character, which a
    plain ``trim`` (spaces only) would not.  NULL, ``---`` and ``-----`` stay.
    """
    return ~F.coalesce(_c(far_end_tid).rlike(RF_SENTINEL_PATTERN), F.lit(False))
