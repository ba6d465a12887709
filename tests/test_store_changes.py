"""The store changes in one step: merges, failures midway, concurrent readers and a second writer."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkkpi.feeds import KPI_COLUMNS, RADIO, RF
from linkkpi.plans import jobs
from linkkpi.plans.load import load_deliveries
from linkkpi.plans.refresh import load_corrections, refresh_days
from linkkpi.sinks.store import Store
from linkkpi.sources.inbox import DELIVERY_SCHEMA
from linkkpi.sources.reference_sql import INBOX_RADIO_FACTS_SQL, INBOX_RF_FACTS_SQL
from tests import feeds_fixture as fx
from tests import oracle

HEADER, GOOD_LINE = fx.RADIO_BODY.splitlines()[:2]


def _deliveries(spark, rows):
    return spark.createDataFrame(rows, DELIVERY_SCHEMA)


def _many(n=6):
    """Deliveries of both feeds, each over two days."""
    rows = []
    for i in range(n):
        for feed, (_, name, at, body) in enumerate(fx.FIRST):
            both = body + "\n".join(body.replace("2020-03-12", "2020-03-13").splitlines()[1:]) + "\n"
            rows.append((2 * i + feed, name.replace("001500", f"{i:06d}"), at + dt.timedelta(minutes=i), both))
    return rows


def _facts(store):
    return [
        Counter(tuple(r) for r in store.facts(f).select("file_id", "line_no", "NeAlias", "Slot", f.measure, "load_id").collect())
        for f in (RADIO, RF)
    ]


def _kpis(store):
    return sorted(tuple(r) for r in store.kpis("hourly").select(*KPI_COLUMNS).collect())


@pytest.fixture()
def single(spark, work_dir):
    """A store in which every delivery is a load of its own."""
    store = Store(spark, work_dir)
    load_deliveries(_deliveries(spark, _many()), store, "set", apart=True)
    return store


def _failing(monkeypatch, method, calls=0):
    """Let a method of the store fail after some calls, as a lost driver would end the work there."""
    real, seen = getattr(Store, method), []

    def stop(self, *args, **kwargs):
        if len(seen) == calls:
            raise OSError("stopped midway")
        seen.append(1)
        return real(self, *args, **kwargs)

    monkeypatch.setattr(Store, method, stop)


@pytest.mark.parametrize("method,calls", [("write_loads", 0), ("remove_deliveries", 0), ("replace_kpi_days", 1)])
def test_correction_stopped_midway_loses_no_day(spark, work_dir, monkeypatch, method, calls):
    store, reader = Store(spark, work_dir), Store(spark, work_dir)
    load_corrections(_deliveries(spark, fx.FIRST), store, "first")
    before = (_facts(reader), _kpis(reader))
    opened = reader.facts(RADIO)
    again = _deliveries(spark, [(8, fx.RADIO_NAME, fx.T0 + dt.timedelta(hours=5), f"{HEADER}\n{GOOD_LINE}\n")])
    with monkeypatch.context() as patch:
        _failing(patch, method, calls)
        with pytest.raises(OSError):
            load_corrections(again, store, "second")
    assert (_facts(reader), _kpis(reader)) == before
    load_corrections(again, store, "second")
    assert {k[0] for k in _facts(reader)[0]} == {8} and len(_kpis(reader)) == 1
    # a frame read before the change still gives what it held then
    assert {r["file_id"] for r in opened.collect()} == {1}


def test_readers_see_a_change_only_when_it_is_complete(spark, work_dir):
    store, reader = Store(spark, work_dir), Store(spark, work_dir)
    with store.change():
        load_deliveries(_deliveries(spark, fx.FIRST), store, "first")
        refresh_days(store)
        assert store.facts(RF).count() == 5 and _kpis(store)
        assert reader.parts() == [] and reader.facts(RF).count() == 0
    assert reader.facts(RF).count() == 5 and _kpis(reader) == _kpis(store)


def test_second_writer_gets_an_error(spark, work_dir):
    store, other = Store(spark, work_dir), Store(spark, work_dir)
    row = spark.range(1).select(F.col("id").alias("file_id"))
    schema = row.selectExpr("file_id", "'x' AS file_name", "'radio' AS feed", "array('Time') AS missing")
    with pytest.raises(RuntimeError, match="another writer"):
        with store.change():
            store.write_file_rejects(schema, "mine")
            other.write_file_rejects(schema, "theirs")
    assert [r["load_id"] for r in store.read("file_rejects", "load_id string").collect()] == ["theirs"]


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_merged_tables_hold_the_inbox_facts(spark, data_root, table_set):
    """Rows, deliveries and levels per day equal those of the facts as SQL states them; files only get fewer."""
    path = f"{data_root}/{table_set}"
    if not os.path.isdir(path):
        pytest.skip(f"no {table_set} tables")
    sql = " UNION ALL ".join(
        f"SELECT '{f.name}', CAST(DateTime_Key AS DATE), count(*), count(DISTINCT file_id), round(sum({f.measure}), 6) FROM ({q}) GROUP BY ALL"
        for f, q in ((RADIO, INBOX_RADIO_FACTS_SQL), (RF, INBOX_RF_FACTS_SQL))
    )
    want = sorted(oracle.duck_rows(oracle.duck_connection(path), sql))
    merged = jobs.fact_store_compaction_job(spark, path).collect()
    assert sorted((r["feed"], r["event_date"], r["fact_rows"], r["deliveries"], round(r["level_sum"], 6)) for r in merged) == want
    assert all(r["files_after"] == 1 <= r["deliveries"] <= r["files_before"] <= r["fact_rows"] for r in merged)


def test_writes_keep_a_month_of_days_open_unless_told_otherwise(spark, work_dir):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    try:
        spark.conf.unset(setting)
        Store(spark, work_dir)
        assert int(spark.conf.get(setting)) > 31
        spark.conf.set(setting, "5")
        Store(spark, work_dir)
        assert spark.conf.get(setting) == "5"
    finally:
        spark.conf.unset(setting)
