"""Files read in blocks load exactly as whole files do."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkkpi.feeds import RADIO, RF
from linkkpi.plans.load import load_deliveries, load_folder
from linkkpi.sinks.store import Store
from linkkpi.sources.deliveries import folder_lines, inbox_folder
from tests import feeds_fixture as fx


@pytest.fixture()
def folder(work_dir):
    """Made-up feed files: one of many blocks, CRLF line ends, a blank line, a byte-order mark, no final break."""
    header, *rows = fx.RADIO_BODY.splitlines()
    bodies = {
        fx.RADIO_NAME: "\n".join([header, *rows * 400]),
        fx.RF_NAME: fx.RF_BODY.replace("\n", "\r\n") + "\r\ncut,short\r\n",
        fx.LATE_NAME: "﻿" + fx.LATE_BODY,
        "SOEM1_TN_RADIO_LINK_POWER_no_time.txt": fx.LATE_BODY.replace("Time", "time"),
        "SOEM1_TN_RADIO_LINK_POWER_header.txt": header,
        "SOEM1_TN_RADIO_LINK_POWER_blank.txt": "\n" + fx.LATE_BODY,
        "notes.txt": "not a feed\n",
    }
    path = f"{work_dir}/inbox"
    os.makedirs(path)
    for name, body in bodies.items():
        with open(f"{path}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(body)
    return path


def _state(store, report):
    facts = [
        sorted(map(tuple, store.facts(f).select("file_id", "line_no", "Object", "Slot", f.measure).collect())) for f in (RADIO, RF)
    ]
    return facts, sorted(map(tuple, store.line_rejects().drop("load_id").collect())), sorted(map(tuple, report.collect()))


def test_blocks_give_the_same_load_as_whole_files(spark, work_dir, folder):
    whole, blocks = Store(spark, f"{work_dir}/whole"), Store(spark, f"{work_dir}/blocks")
    want = _state(whole, load_deliveries(inbox_folder(spark, folder), whole, "x"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        _, lines = folder_lines(spark, folder)
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
        got = _state(blocks, load_folder(folder, blocks, "x"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == want and len(want[0][0]) > 1600


def test_blocks_are_small(spark, folder):
    """The large file is cut, so no task holds it whole."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        columns = [f"_metadata.file_{c}" for c in ("name", "block_start", "block_length")]
        rows = spark.read.text(folder).select(*columns).distinct().collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(r["file_name"] == fx.RADIO_NAME for r in rows) > 10
    assert max(r["file_block_length"] for r in rows) <= 4096
