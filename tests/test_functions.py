"""Golden values of the column expressions, one row per hand-traced case."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkkpi.functions import (
    datetime_key,
    is_decimal,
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

# Object -> (Link, TID, FarEndTID, slots, Port)
RADIO_CASES = [
    ("1/2/3_A_B", "2/3", "A", "B", ["2"], "3"),
    ("1/2.1/1__A__B", "2/1", "A", "B", ["2"], "1"),
    ("1/2.1+3.1/1_A_B", "2+3/1", "A", "B", ["2", "3"], "1"),
    ("1/2.1/3_A_B", "2/3", "A", "B", ["2"], "3"),
    ("1/4+5/2_X_A_B", "4+5/2", "A", "B", ["4", "5"], "2"),
    ("1/2/3_B", "2/3", "", "B", ["2"], "3"),
    ("1/2/3", "2/3", "", "1/2/3", ["2"], "3"),
    ("1/2/3/4_A_B", "2/3", "A", "B", ["2"], "3"),
    ("/1//2/3_A_B", "2/3", "A", "B", ["2"], "3"),
    ("1/2.1_A_B", "1/2.1", "A", "B", ["1"], "2.1"),
    ("1/2.1/3/4_A_B", "1/2.1/3/4", "A", "B", ["1"], "2.1"),
    ("1/2.1.5/3_A_B", "2.1.5/3", "A", "B", ["2.1.5"], "3"),
    ("1/2.1++3.1/1_A_B", "2+3/1", "A", "B", ["2", "3"], "1"),
    ("1/2++3/1_A_B", "2++3/1", "A", "B", ["2", "", "3"], "1"),
    ("1/2/3.4_A_B", "2/3.4", "A", "B", ["2"], "3.4"),
    ("ETH_A_B", "ETH", "A", "B", ["ETH"], ""),
    ("_A_B", "", "", "B", [""], ""),
    ("", "", "", "", [""], ""),
    ("1/2_A_B", None, "A", "B", None, None),
]

# Object -> (Slot, Port)
RF_CASES = [
    ("1/2.1/1", "2", "1"),
    ("1/2.1/3", "2", "1"),
    ("1/12.2", "12", "2"),
    ("1/2.1+3.1/1", "2", "1+3"),
    ("1/2.1_A_B", "2", "1_A_B"),
    ("1/2+3/1", "1/2+", ""),
    ("1/2/3", "1/2/3+", ""),
    ("2.1", "", "1"),
    ("1/.5", "", "5"),
    ("1/2.", "2", ""),
    ("1/2..7/1", "2", "7"),
    ("1/2./4", "2", "4"),
    (".1/2", "", ""),
    ("ETH", "", ""),
    ("", "", ""),
]


def test_radio_object_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in RADIO_CASES], "Object string").withColumn("Link", radio_link())
    got = {
        r["Object"]: (r["Link"], r["TID"], r["FarEndTID"], r["slots"], r["Port"])
        for r in df.select(
            "Object",
            "Link",
            radio_tid().alias("TID"),
            radio_far_end_tid().alias("FarEndTID"),
            radio_slots().alias("slots"),
            radio_port().alias("Port"),
        ).collect()
    }
    for obj, link, tid, far, slots, port in RADIO_CASES:
        assert got[obj] == (link, tid, far, slots, port), obj


def test_rf_object_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in RF_CASES], "Object string")
    got = {r[0]: (r[1], r[2]) for r in df.select("Object", rf_slot(), rf_port()).collect()}
    for obj, slot, port in RF_CASES:
        assert got[obj] == (slot, port), obj


def test_radio_filter_values(spark):
    values = ["-", "link-down", "no-response", " - ", "timeout", "LOF", "Unavailable", "", None]
    df = spark.createDataFrame([(v,) for v in values], "FailureDescription string")
    got = dict(df.select("FailureDescription", radio_keep()).collect())
    assert [got[v] for v in values] == [True, True, True, True, False, False, False, False, False]


def test_rf_filter_values(spark):
    values = ["----", " ---- ", "\t----", "---- ", "　---- ", "---", "-----", "", "-- --", " ---- x", None]
    df = spark.createDataFrame([(v,) for v in values], "FarEndTID string")
    got = [r[0] for r in df.select(rf_keep()).collect()]
    assert got == [False, False, False, False, False, True, True, True, True, True, True]


def test_network_sid(spark):
    df = spark.createDataFrame([("NE1", "TYPE1"), ("NE1 ", "TYPE1"), ("ne1", "TYPE1")], "NeAlias string, NeType string")
    sids = [r[0] for r in df.select(network_sid()).collect()]
    assert sids[0] == 1701550941
    assert all(0 <= s <= 2**31 - 1 for s in sids)
    assert len(set(sids)) == 3


@pytest.mark.parametrize(
    "text, ok",
    [
        ("2020-03-12 00:15:00", True),
        ("2026-02-28 23:45:00", True),
        ("2024-02-29 12:00:00", True),
        ("2026-02-29 12:00:00", False),
        ("0000-00-00 00:00:00", False),
        ("2026-01-01 24:00:00", False),
        (" 2020-03-12 00:15:00", False),
        ("2020-03-12 00:15:00 ", False),
        ("2020-03-12T00:15:00", False),
        ("2020-03-12 00:15:00.5", False),
        ("2020-3-12 00:15:00", False),
        ("", False),
        ("N/A", False),
    ],
)
def test_datetime_key(spark, text, ok):
    value = spark.createDataFrame([(text,)], "Time string").select(datetime_key()).first()[0]
    assert (value is not None) == ok
    if ok:
        assert value.strftime("%Y-%m-%d %H:%M:%S") == text


def test_decimal_layout(spark):
    values = ["-47.3", "47", "+1.5", "-0.0", "1.", ".5", "1e3", "N/A", "", " -1.0", None]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v string").select(is_decimal(F.col("v"))).collect()]
    assert got == [True, True, True, True, False, False, False, False, False, False, False]


def test_text_with_a_trailing_line_break_is_not_parsed(spark):
    from linkkpi.functions.keys import datetime_key, measure

    rows = [("2020-03-12 00:15:00" + end, "-47.3" + end) for end in ("\n", "\r", "\r\n", "")]
    found = spark.createDataFrame(rows, "t string, m string").select(datetime_key("t"), measure("m")).collect()
    assert [tuple(v is None for v in r) for r in found] == [(True, True)] * 3 + [(False, False)]


def test_a_cluster_needs_a_shared_folder():
    from types import SimpleNamespace

    import pytest

    from linkkpi.session import shared_dir

    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
