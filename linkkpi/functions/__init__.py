"""Column expressions: Object parsing, keys, time buckets and feed filters."""

from linkkpi.functions.filters import radio_keep, rf_keep
from linkkpi.functions.keys import (
    datetime_key,
    day_start,
    event_date,
    hour_start,
    is_decimal,
    measure,
    network_sid,
)
from linkkpi.functions.objects import (
    radio_far_end_tid,
    radio_link,
    radio_port,
    radio_slots,
    radio_tid,
    rf_port,
    rf_slot,
)

__all__ = [
    "datetime_key",
    "day_start",
    "event_date",
    "hour_start",
    "is_decimal",
    "measure",
    "network_sid",
    "radio_far_end_tid",
    "radio_keep",
    "radio_link",
    "radio_port",
    "radio_slots",
    "radio_tid",
    "rf_keep",
    "rf_port",
    "rf_slot",
]
