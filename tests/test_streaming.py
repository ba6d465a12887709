"""The checkpointed ingest stream: restarts, replayed batches and agreement with a batch load."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from linkkpi.feeds import KPI_COLUMNS
from linkkpi.plans.load import load_deliveries
from linkkpi.plans.refresh import refresh_days
from linkkpi.sinks.store import Store
from linkkpi.sources.deliveries import delivery_record_stream, inbox_folder, inbox_folder_stream
from linkkpi.sources.inbox import DELIVERY_SCHEMA
from linkkpi.streaming.ingest import run_available, start_folder_ingest
from tests import feeds_fixture as fx

# A repeated name, delivered later with a changed line; the stream must skip it.
REPEAT = [(4, fx.RADIO_NAME, dt.datetime(2020, 3, 12, 2), fx.RADIO_BODY.replace("-40.0", "-10.0"))]


def _land(spark, rows, landing, index):
    spark.createDataFrame(rows, DELIVERY_SCHEMA).coalesce(1).write.parquet(f"{landing}/arrivals-{index:03d}")


def _state(store):
    """Everything a replay could disturb: fact rows per load, audit rows and hourly KPIs."""
    facts = sorted(
        (r["load_id"], r["n"])
        for r in store.read("radio_facts", "load_id string").groupBy("load_id").agg(F.count("*").alias("n")).collect()
    )
    loads = sorted((r["file_id"], r["status"], r["fact_rows"]) for r in store.loads().collect())
    kpis = sorted(tuple(r) for r in store.kpis("hourly").select(*KPI_COLUMNS).collect())
    return facts, loads, kpis


def test_stream_restart_and_replay(spark, work_dir):
    landing, checkpoint = f"{work_dir}/landing", f"{work_dir}/checkpoint"
    store = Store(spark, f"{work_dir}/store")
    _land(spark, fx.FIRST, landing, 0)
    run_available(delivery_record_stream(spark, f"{landing}/*", 1), store, checkpoint)
    _land(spark, fx.LATE, landing, 1)
    _land(spark, REPEAT, landing, 2)
    run_available(delivery_record_stream(spark, f"{landing}/*", 1), store, checkpoint)

    loads = {r["file_id"]: r for r in store.loads().collect()}
    assert {k: v["status"] for k, v in loads.items()} == {1: "loaded", 2: "loaded", 3: "loaded", 4: "skipped"}
    assert loads[4]["fact_rows"] is None
    hourly = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in store.kpis("hourly").collect()}
    assert hourly[(fx.H1, "NE1", "T1")] == (-41.0, -43.0, 2.0)
    assert hourly[(fx.H0, "NE1", "T1")] == (-42.0, -40.0, -2.0)
    before = _state(store)

    # Simulate a crash after the last batch wrote its output but before it was
    # committed: forget its commit, so the restarted query runs it again.
    commits = f"{checkpoint}/commits"
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
    run_available(delivery_record_stream(spark, f"{landing}/*", 1), store, checkpoint)
    assert _state(store) == before
    assert store.loads().count() == 4


def test_stream_equals_batch_of_first_deliveries(spark, work_dir):
    rows = fx.FIRST + fx.LATE + REPEAT
    stream_store = Store(spark, f"{work_dir}/stream")
    landing = f"{work_dir}/landing"
    for i, row in enumerate(sorted(rows, key=lambda r: (r[2], r[0]))):
        _land(spark, [row], landing, i)
    run_available(delivery_record_stream(spark, f"{landing}/*", 2), stream_store, f"{work_dir}/checkpoint")

    batch_store = Store(spark, f"{work_dir}/batch")
    firsts = spark.createDataFrame([r for r in rows if r[0] != 4], DELIVERY_SCHEMA)
    load_deliveries(firsts, batch_store, "batch")
    refresh_days(batch_store, batch_store.fact_days("batch"))

    def kpis(store, grain):
        return sorted(tuple(r) for r in store.kpis(grain).select(*KPI_COLUMNS).collect())

    assert kpis(stream_store, "hourly") == kpis(batch_store, "hourly")
    assert kpis(stream_store, "daily") == kpis(batch_store, "daily")


def test_inbox_folder_reads_raw_files(spark, work_dir):
    folder = f"{work_dir}/inbox"
    os.makedirs(folder)
    for _, name, _, body in fx.FIRST:
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write(body)
    got = inbox_folder(spark, folder).select("file_name", "body", F.col("file_id").isNotNull().alias("has_id")).collect()
    assert sorted((r["file_name"], r["body"], r["has_id"]) for r in got) == sorted(
        (name, body, True) for _, name, _, body in fx.FIRST
    )


def test_folder_of_raw_files_is_loaded_once_through_a_restart(spark, work_dir):
    folder, store = f"{work_dir}/inbox", Store(spark, f"{work_dir}/store")
    os.makedirs(folder)

    def run(rows):
        for _, name, _, body in rows:
            with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
                fh.write(body)
        run_available(inbox_folder_stream(spark, folder), store, f"{work_dir}/checkpoint", kpi_mode=None)

    run(fx.FIRST)
    run(fx.LATE)
    loads = sorted((r["file_name"], r["status"]) for r in store.loads().collect())
    assert loads == sorted((name, "loaded") for _, name, _, _ in fx.FIRST + fx.LATE)
    assert store.kpis("hourly").count() == 0
    refresh_days(store)
    served = {(r[0], r[1], r[2]): r[4] for r in store.kpis("hourly").collect()}
    assert served[(fx.H1, "NE1", "T1")] == -43.0


def test_names_seen_are_kept_through_restarts(spark, work_dir):
    """A name is loaded once, whichever folder it lands in; the earlier loads are not read to know it."""
    store = Store(spark, f"{work_dir}/store")

    def run(day, rows):
        os.makedirs(f"{work_dir}/inbox/{day}")
        for _, name, _, body in rows:
            with open(f"{work_dir}/inbox/{day}/{name}", "w", encoding="utf-8") as out:
                out.write(body)
        query = start_folder_ingest(f"{work_dir}/inbox/*", store, f"{work_dir}/checkpoint", available_now=True)
        query.awaitTermination()
        assert query.exception() is None

    run("one", [*fx.FIRST, (9, "SOEM1_TN_RFInputPower_empty.txt", None, "")])
    with store.change():
        store.swap(store.parts("loads"), [])
    run("two", [*fx.LATE, *REPEAT])
    loads = sorted((r["file_name"], r["status"]) for r in store.loads().collect())
    assert loads == sorted([(fx.LATE_NAME, "loaded"), (fx.RADIO_NAME, "skipped")])
    served = {(r[0], r[1], r[2]): (r[3], r[4], r[5]) for r in store.kpis("hourly").select(*KPI_COLUMNS).collect()}
    assert served == {**fx.HOURLY, (fx.H1, "NE1", "T1"): (-41.0, -43.0, 2.0)}
