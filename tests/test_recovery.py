"""Facts recovered from quarantine: case of names, quoted fields and missing types; the lines are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkkpi.feeds import RADIO, RF
from linkkpi.operators.network import element_register
from linkkpi.plans.load import load_deliveries
from linkkpi.plans.recovery import quoted_fields, recover
from linkkpi.sinks.store import Store
from linkkpi.sources.inbox import DELIVERY_SCHEMA
from tests import feeds_fixture as fx

HEADER, GOOD = fx.RADIO_BODY.splitlines()[:2]
NAME = "SOEM1_TN_RADIO_LINK_POWER_{}.txt"


def test_quoted_fields(spark):
    cases = {
        'a,"b,c",d': ["a", "b,c", "d"],
        '"say ""hi""",,x': ['say "hi"', "", "x"],
        ',"",': ["", "", ""],
        'a"b,c': ['a"b', "c"],
        '"open,b': None,
        '"a"b,c': None,
        "": [""],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "line string").select("line", quoted_fields(F.col("line")).alias("f"))
    assert {r["line"]: r["f"] for r in rows.collect()} == cases


def test_recovers_each_fault_once(spark, work_dir):
    no_type = "\n".join(",".join(v for i, v in enumerate(row.split(",")) if i != 4) for row in (HEADER, GOOD, GOOD.replace("NE1", " ne1"), GOOD.replace("NE1", "NE9")))
    bodies = {
        10: HEADER.replace("Time", "time") + "\n" + GOOD + "\n" + GOOD.replace("-40.0", "N/A"),
        11: f'{HEADER}\n{GOOD}\n{GOOD.replace("n1,", chr(34) + "n1, annex" + chr(34) + ",")}\n{GOOD},more',
        12: no_type,
        13: HEADER.replace("Object", "Thing") + "\n" + GOOD,
    }
    rows = [(i, NAME.format(i), fx.T0, body) for i, body in bodies.items()]
    deliveries = spark.createDataFrame([*rows, fx.FIRST[1]], DELIVERY_SCHEMA)
    known = spark.createDataFrame([("NE1", "T7", "2020-03-12 00:15:00")], "NeAlias string, NeType string, Time string")
    store = Store(spark, work_dir)
    load_deliveries(deliveries, store, "inbox")
    assert store.facts(RADIO).count() == 2 and store.kpis("hourly").count() == 0
    for _ in range(2):
        recover(deliveries, element_register(known), store, "recovered")
        got = store.read("radio_facts", "file_id bigint, line_no int, NeAlias string, NeType string, Slot string, load_id string", load_id="recovered")
        # the link of every line has two slots
        assert sorted(map(tuple, got.drop("load_id", "Slot").distinct().collect())) == [
            (10, 2, "NE1", "T1"), (11, 3, "NE1", "T1"), (12, 2, "NE1", "T7"), (12, 3, " ne1", "T7"),
        ]
        assert got.count() == 8 and store.facts(RADIO).count() == 10 and store.facts(RF).count() == 5
        assert sorted((r["file_id"], r["line_no"], r["reason"]) for r in store.line_rejects().collect()) == [
            (10, 3, "bad_measure"), (11, 4, "field_count"), (12, 4, "no_type"),
        ]
        assert [r["file_id"] for r in store.read("file_rejects", "file_id bigint").collect()] == [13]
        assert store.kpis("hourly").count() == 1
