"""Key, time and number expressions shared by both feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Measurement times are exactly 'YYYY-MM-DD HH:MM:SS'; anything else is unparsable.
# '\z' is the very end: '$' would also match before a final line break.
TIME_LAYOUT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A measure is an optionally signed decimal number such as -47.3.
DECIMAL_LAYOUT = r"^[+-]?[0-9]+([.][0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def network_sid(alias: Column | str = "NeAlias", ne_type: Column | str = "NeType") -> Column:
    """Stable, non-negative 31-bit surrogate key of an (NeAlias, NeType) pair.

    The first 8 hex digits of MD5(alias || type) read as an unsigned integer
    with the top bit cleared.  Different pairs may share a value, so it is a
    label for reports and exports, never a join key.
    """
    digest = F.md5(F.concat(_c(alias), _c(ne_type)))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").bitwiseAND(F.lit(0x7FFFFFFF))


def datetime_key(time: Column | str = "Time") -> Column:
    """Parse measurement time text into a zone-less timestamp, NULL when unparsable.

    The layout gate rejects what a plain cast would tolerate (surrounding
    spaces, a ``T`` separator, fractions); the cast then rejects impossible
    calendar values such as 2026-02-30 or 24:00:00.
    """
    time = _c(time)
    return F.when(time.rlike(TIME_LAYOUT), time.try_cast("timestamp_ntz"))


def is_decimal(value: Column | str) -> Column:
    """True when the text is a plain decimal number; NULL text gives False."""
    return F.coalesce(_c(value).rlike(DECIMAL_LAYOUT), F.lit(False))


def measure(value: Column | str) -> Column:
    """A measure text as a double, NULL unless it is a plain decimal number."""
    value = _c(value)
    return F.when(is_decimal(value), value.try_cast("double"))


def hour_start(ts: Column | str = "DateTime_Key") -> Column:
    """Start of the hour of a zone-less timestamp, still zone-less.

    Built from its fields rather than with ``date_trunc``, which would go
    through the session time zone.
    """
    ts = _c(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_start(ts: Column | str = "DateTime_Key") -> Column:
    """Midnight of the day of a zone-less timestamp, still zone-less."""
    return F.to_date(_c(ts)).cast("timestamp_ntz")


def event_date(ts: Column | str = "DateTime_Key") -> Column:
    """Calendar day of a zone-less timestamp; the partition key of every stored table."""
    return F.to_date(_c(ts))
