"""Delivered files end to end: load, refresh, late data, append mode and awkward files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkkpi.feeds import KPI_COLUMNS, RADIO, RF
from linkkpi.operators.kpi import rollup
from linkkpi.plans.load import load_deliveries
from linkkpi.plans.refresh import load_and_refresh, refresh_days
from linkkpi.sinks.store import Store
from linkkpi.sources.inbox import DELIVERY_SCHEMA
from tests import feeds_fixture as fx


KPI_DDL = "DateTime_Key timestamp_ntz, NeAlias string, NeType string, RFInputPower double, MaxRxLevel double, RSL_Deviation double"


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def _kpi_map(df):
    return {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in df.select(*KPI_COLUMNS).collect()}


def _load(spark, store, rows, load_id, mode="replace"):
    report = load_deliveries(_deliveries(spark, rows), store, load_id)
    refresh_days(store, store.fact_days(load_id), mode=mode, load_id=load_id)
    return {r["file_id"]: r for r in report.collect()}


def test_end_to_end_and_late_file(spark, work_dir):
    store = Store(spark, work_dir)
    report = _load(spark, store, fx.FIRST, "first")
    assert report[1]["status"] == "loaded" and report[2]["status"] == "loaded"
    assert store.facts(RADIO).count() == 5
    assert store.facts(RF).count() == 5
    assert _kpi_map(store.kpis("hourly")) == fx.HOURLY
    assert _kpi_map(store.kpis("daily")) == fx.DAILY

    by_type = _kpi_map(rollup(store.kpis("hourly"), "NeType"))
    assert by_type == {(fx.H0, None, "T1"): (-42.0, -35.0, -2.0), (fx.H1, None, "T1"): (-41.0, -50.0, 9.0)}
    assert _kpi_map(rollup(store.kpis("daily"), "NeType")) == {(fx.H0, None, "T1"): (-41.0, -35.0, -1.0)}

    _load(spark, store, fx.LATE, "late")
    hourly = _kpi_map(store.kpis("hourly"))
    assert hourly[(fx.H1, "NE1", "T1")] == (-41.0, -43.0, 2.0)
    assert hourly[(fx.H0, "NE1", "T1")] == (-42.0, -40.0, -2.0)
    assert _kpi_map(store.kpis("daily")) == fx.DAILY


def test_append_mode_keeps_stale_deviation(spark, work_dir):
    store = Store(spark, work_dir)
    _load(spark, store, fx.FIRST, "first", mode="append")
    _load(spark, store, fx.LATE, "late", mode="append")
    served = _kpi_map(rollup(store.kpis("hourly", snapshots=True), "NeAlias"))
    assert served[(fx.H1, "NE1", None)][2] == 9.0
    snapshots = store.kpis("hourly", snapshots=True).filter(F.col("DateTime_Key") == fx.H1).collect()
    assert sorted(r["RSL_Deviation"] for r in snapshots) == [2.0, 9.0]


def test_rollup_rejects_other_dimension(spark, work_dir):
    store = Store(spark, work_dir)
    try:
        rollup(store.kpis("hourly"), "Slot")
    except ValueError:
        return
    raise AssertionError("an unknown rollup dimension must raise")


def test_awkward_files(spark, work_dir):
    radio_header = "NodeName,Object,Time,NeAlias,NeType,Position,MaxRxLevel,IdLogNum,FailureDescription"
    good = "n1,1/2/1_A_B,2020-03-12 00:15:00,NE1,T1,0,-40.0,1,-"
    t = dt.datetime(2020, 3, 12, 1)
    name = "SOEM1_TN_RADIO_LINK_POWER_x{}.txt"
    rows = [
        (10, name.format(10), t, radio_header.replace("Time", "time") + "\n" + good + "\n"),
        (11, name.format(11), t, ""),
        (12, name.format(12), t, radio_header + "\n"),
        (13, name.format(13), t, radio_header + "\n" + good + "\n\n" + good + "\n"),
        (14, name.format(14), t, radio_header + '\n"n1, annex",1/2/1_A_B,2020-03-12 00:15:00,NE1,T1,0,-40.0,1,-\n'),
        (15, name.format(15), t, radio_header + "\nn1,1/2/1_A_B,2020-03-12 00:15:00,NE1\n"),
        (16, name.format(16), t, "MaxRxLevel,FailureDescription,Object,Time,NeAlias,NeType\n-40.0,-,1/2/1_A_B,2020-03-12 00:15:00,NE1,T1"),
        (17, name.format(17), t, "\ufeff" + radio_header + "\r\n" + good + "\r\n"),
        (18, name.format(18), t, radio_header + "\nn1,1/2/1_A_B,N/A,NE1,T1,0,-40.0,1,-\nn1,1/2/1_A_B,2020-03-12 00:15:00,NE1,T1,0,x,1,-\n"),
        (19, "SOEM1_TN_RADIO_LINK_POWER_y.csv", t, radio_header + "\n" + good),
        (20, "soem1_tn_radio_link_power_y.txt", t, radio_header + "\n" + good),
        (21, name.format(13), t + dt.timedelta(hours=1), radio_header + "\n" + good + "\n"),
        (22, "SOEM1_TN_RFInputPower_z.txt", t,
         "NodeName,Object,Time,NeAlias,NeType,POSITION,RFInputPower\nn1,1/2.1/1,2020-03-12 00:15:00,NE1,T1,0,-41.0\n"),
    ]
    store = Store(spark, work_dir)
    report = {r["file_id"]: r for r in load_deliveries(_deliveries(spark, rows), store, "awkward").collect()}
    assert report[10]["status"] == "rejected"
    assert report[11]["status"] == "empty" and report[11]["data_lines"] is None
    assert (report[12]["status"], report[12]["data_lines"], report[12]["fact_rows"]) == ("loaded", 0, 0)
    assert (report[13]["data_lines"], report[13]["fact_rows"], report[13]["repeat"]) == (2, 2, False)
    assert (report[14]["rejected_rows"], report[14]["fact_rows"]) == (1, 0)
    assert (report[15]["rejected_rows"], report[15]["fact_rows"]) == (1, 0)
    assert (report[16]["status"], report[16]["fact_rows"]) == ("loaded", 1)
    assert (report[17]["data_lines"], report[17]["fact_rows"]) == (1, 1)
    assert (report[18]["rejected_rows"], report[18]["fact_rows"]) == (2, 0)
    assert report[19]["status"] == "ignored" and report[20]["status"] == "ignored"
    assert report[21]["repeat"] is True and report[21]["status"] == "loaded"
    assert (report[22]["status"], report[22]["fact_rows"]) == ("loaded", 1)

    reasons = {
        (r["file_id"], r["reason"])
        for r in store.read("line_rejects", "file_id bigint, reason string, load_id string").collect()
    }
    assert reasons == {(14, "field_count"), (15, "field_count"), (18, "bad_time"), (18, "bad_measure")}
    missing = store.read("file_rejects", "file_id bigint, missing array<string>, load_id string").collect()
    assert [(r["file_id"], r["missing"]) for r in missing] == [(10, ["Time"])]
    rf = store.facts(RF).collect()
    assert [(r["Slot"], r["Port"], r["FarEndTID"]) for r in rf] == [("2", "1", None)]


def test_concurrent_writes_all_run_and_failures_surface(spark):
    import threading

    import pytest

    from linkkpi.plans.load import run_together

    done = []
    lock = threading.Lock()

    def count(n):
        spark.range(n).count()
        with lock:
            done.append(n)

    run_together(lambda: count(10), lambda: count(20), lambda: count(30))
    assert sorted(done) == [10, 20, 30]

    def fail():
        raise ValueError("write failed")

    with pytest.raises(ValueError, match="write failed"):
        run_together(lambda: count(40), fail)
    assert 40 in done


def test_reload_replaces_all_that_the_load_wrote(spark, work_dir):
    store = Store(spark, work_dir)

    def load(rows):
        load_and_refresh(store, "day", lambda: load_deliveries(_deliveries(spark, rows), store, "day"))

    # the first delivery wrongly dates everything a day later, and holds a line that is cut short
    wrong = [(i, name, at, body.replace("2020-03-12", "2020-03-13") + "cut,short\n") for i, name, at, body in fx.FIRST]
    load(wrong)
    assert {k[0].day for k in _kpi_map(store.kpis("hourly"))} == {13}
    assert store.read("line_rejects", "reason string").filter("reason = 'field_count'").count() == 2
    load(fx.FIRST)
    assert store.facts(RADIO).count() == 5 and store.facts(RF).count() == 5
    assert store.read("line_rejects", "reason string").filter("reason = 'field_count'").count() == 0
    assert _kpi_map(store.kpis("hourly")) == fx.HOURLY
    assert _kpi_map(store.kpis("daily")) == fx.DAILY


def test_replaced_days_and_snapshots_share_a_store(spark, work_dir):
    store = Store(spark, work_dir)
    legacy = spark.createDataFrame([(dt.datetime(2019, 1, 1), "NE0", "T1", -40.0, -41.0, 1.0)], KPI_DDL)
    store.append_kpi_snapshot(legacy, "hourly", "legacy")
    _load(spark, store, fx.FIRST, "first")
    _load(spark, store, fx.LATE, "late", mode="append")
    assert _kpi_map(store.kpis("hourly")) == fx.HOURLY
    loads = {r["load_id"] for r in store.kpis("hourly", snapshots=True).select("load_id").collect()}
    assert loads == {None, "legacy", "late"}
