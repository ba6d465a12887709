"""The table store: fact, quarantine, load-audit and KPI tables as Parquet folders, switched in one step.

Tables under one root folder (a path on the cluster's shared file system):

* ``radio_facts``, ``rf_facts`` -- typed facts by ``event_date``, each with the ``load_id`` that wrote it.
* ``radio_rejects``, ``rf_rejects`` (rows of landed readings), ``line_rejects`` (lines of
  delivered files), ``file_rejects`` (delivered files whose header lacks a required
  column) and ``loads`` (one row per delivery).
* ``kpi_hourly``, ``kpi_daily`` -- the current KPI rows by ``event_date``.  In place of loads, the
  catalog names the folders of facts that a day's hourly rows were built from.
* ``kpi_hourly_snapshots``, ``kpi_daily_snapshots`` -- what append mode adds, as the legacy store did.
* ``kpi_changes`` -- what each load changed in the hourly KPIs.

Files are never changed or removed.  Every write makes a new folder, and
``catalog.json`` lists the folders that are current, with the day and the loads that each
holds.  A change writes any number of tables and then replaces that one file:

* readers see all of a change or nothing of it, and a DataFrame read earlier stays whole;
* a change that fails midway leaves the store as it was, and can simply run again;
* a day's or a load's rows are read from their own folders, without listing the others.

The store takes one writer at a time; a second one gets an error when it finishes.
Folders that the catalog no longer names take up space until an operator removes them.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import threading
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkkpi.feeds import KPI_COLUMNS, RADIO, RF, Feed
from linkkpi.functions import event_date
from linkkpi.sinks.files import matching, read_text, replace_text

RADIO_FACT_SCHEMA = (
    "Network_SID bigint, DateTime_Key timestamp_ntz, Object string, Time string, NeAlias string, "
    "NeType string, MaxRxLevel double, FailureDescription string, Link string, TID string, "
    "FarEndTID string, Slot string, Port string, source_file string, file_id bigint, line_no int, "
    "slot_pos int, load_id string, event_date date"
)
RF_FACT_SCHEMA = (
    "Network_SID bigint, DateTime_Key timestamp_ntz, NodeName string, Object string, Time string, "
    "NeAlias string, NeType string, RFInputPower double, FarEndTID string, Slot string, Port string, "
    "source_file string, file_id bigint, line_no int, load_id string, event_date date"
)
KPI_SCHEMA = (
    "DateTime_Key timestamp_ntz, NeAlias string, NeType string, RFInputPower double, "
    "MaxRxLevel double, RSL_Deviation double, event_date date"
)
KPI_SNAPSHOT_SCHEMA = KPI_SCHEMA + ", load_id string"
RADIO_REJECT_SCHEMA = (
    "source_file string, line_no int, reason string, Object string, Time string, MaxRxLevel string, load_id string"
)
RF_REJECT_SCHEMA = (
    "source_file string, line_no int, reason string, Object string, Time string, RFInputPower string, load_id string"
)
LINE_REJECT_SCHEMA = "file_id bigint, line_no int, feed string, reason string, line string, load_id string"
FILE_REJECT_SCHEMA = "file_id bigint, file_name string, feed string, missing array<string>, load_id string"
LOAD_SCHEMA = (
    "file_id bigint, file_name string, arrived_at timestamp_ntz, feed string, status string, "
    "data_lines bigint, rejected_rows bigint, fact_rows bigint, repeat boolean, load_id string"
)

KPI_CHANGE_SCHEMA = (
    "load_date date, DateTime_Key timestamp_ntz, NeAlias string, NeType string, change string, "
    "RFInputPower double, MaxRxLevel double, RSL_Deviation double, load_id string"
)

CATALOG = "catalog.json"
# Between the id of a set of deliveries and that of one of them.
OF_SET = "@"
# Days that a task writes at once.  Spark sorts only the rows of further ones, so a month's rows are never spilled for a sort.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters", "32"


class Part(NamedTuple):
    """A folder of one table (and one day, in tables kept by day) and the loads whose rows are in it."""

    table: str
    day: str | None
    folder: str
    loads: tuple[str, ...]

    @property
    def path(self) -> str:
        return f"{self.table}/{self.folder}" + (f"/event_date={self.day}" if self.day else "")


def belongs(load: str, load_id: str) -> bool:
    """Whether ``load`` is load ``load_id`` or one of its deliveries that were kept apart."""
    return load == load_id or load.startswith(load_id + OF_SET)


def fact_table(feed: Feed) -> tuple[str, str]:
    return ("radio_facts", RADIO_FACT_SCHEMA) if feed is RADIO else ("rf_facts", RF_FACT_SCHEMA)


class Store:
    """Tables under ``root``; rows stay in DataFrames, and only the catalog of folders passes through the driver."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._draft: list[Part] | None = None
        self._lock = threading.Lock()
        if spark.conf.get(OPEN_FILES[0], "0") == "0":
            spark.conf.set(*OPEN_FILES)

    # -- the catalog ----------------------------------------------------------

    def parts(self, table: str | None = None) -> list[Part]:
        """The current folders, of one table or of all; within a change, with what it has written so far."""
        if self._draft is not None:
            parts = self._draft
        else:
            text = read_text(self.spark, f"{self.root}/{CATALOG}")
            parts = [Part(t, d, f, tuple(loads)) for t, d, f, loads in json.loads(text)] if text else []
        return [p for p in parts if table in (None, p.table)]

    @contextmanager
    def change(self) -> Iterator[None]:
        """Publish all writes of the ``with`` block at once when it ends, or none if it fails.

        Reads through this object see the block's own writes.  A change within a
        change is part of the outer one.
        """
        if self._draft is not None:
            yield
            return
        before = self.parts()
        self._draft = list(before)
        try:
            yield
            after = self._draft
        finally:
            self._draft = None
        if self.parts() != before:
            raise RuntimeError(f"another writer changed {self.root} at the same time; run this change again")
        lines = ",\n".join(json.dumps(part) for part in sorted(after, key=lambda p: (p.table, p.day or "", p.folder)))
        replace_text(self.spark, f"{self.root}/{CATALOG}", f"[{lines}]")

    def swap(self, old: Collection[Part], new: Iterable[Part]) -> None:
        """Within a change: make ``new`` current in place of ``old``."""
        gone = set(old)
        with self._lock:  # independent tables are written by concurrent jobs
            self._draft = [p for p in self._draft if p not in gone] + list(new)

    # -- reading ---------------------------------------------------------------

    def rows(self, parts: Iterable[Part], schema: str) -> DataFrame:
        """The rows of some parts of one table; only their folders are listed."""
        struct = StructType.fromDDL(schema)
        parts = list(parts)
        if not parts:
            return self.spark.createDataFrame([], struct)
        base = f"{self.root}/{parts[0].table}"
        paths = sorted({f"{self.root}/{p.path}" for p in parts})
        return self.spark.read.schema(struct).option("basePath", base).parquet(*paths).select(*struct.names)

    def read(self, table: str, schema: str, *, days: Collection[dt.date] | None = None, load_id: str | None = None) -> DataFrame:
        """A table's current rows, of all days or some, and of all loads or one."""
        parts = self.parts(table)
        if days is not None:
            wanted = {str(day) for day in days}
            parts = [p for p in parts if p.day in wanted]
        if load_id is None:
            return self.rows(parts, schema)
        found = self.rows([p for p in parts if any(belongs(load, load_id) for load in p.loads)], schema)
        return found.where((F.col("load_id") == load_id) | F.col("load_id").startswith(load_id + OF_SET))

    def facts(self, feed: Feed, days: Collection[dt.date] | None = None) -> DataFrame:
        return self.read(*fact_table(feed), days=days)

    def line_rejects(self) -> DataFrame:
        return self.read("line_rejects", LINE_REJECT_SCHEMA)

    def kpis(self, grain: str, snapshots: bool = False, days: Collection[dt.date] | None = None) -> DataFrame:
        """The current KPI rows; with ``snapshots`` also every snapshot, each with its ``load_id`` (NULL if current)."""
        current = self.read(f"kpi_{grain}", KPI_SCHEMA, days=days)
        if not snapshots:
            return current
        stored = self.read(f"kpi_{grain}_snapshots", KPI_SNAPSHOT_SCHEMA, days=days)
        return stored.unionByName(current.withColumn("load_id", F.lit(None).cast("string")))

    def loads(self, load_id: str | None = None) -> DataFrame:
        return self.read("loads", LOAD_SCHEMA, load_id=load_id)

    def fact_days(self, load_id: str | None = None) -> list[dt.date]:
        """Days that hold facts, or may hold facts of one load; known from the catalog alone."""
        days = {
            p.day
            for p in self.parts()
            if p.table in ("radio_facts", "rf_facts")
            and (load_id is None or any(belongs(load, load_id) for load in p.loads))
        }
        return sorted(dt.date.fromisoformat(day) for day in days)

    # -- writing ---------------------------------------------------------------

    def write_parts(self, df: DataFrame, table: str, by_day: bool) -> list[Part]:
        """Write ``df`` to a new folder, apart for each value of its column ``part``; the parts are not yet current."""
        write = f"write=w-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/{table}/{write}"
        df.write.partitionBy("part", *(["event_date"] if by_day else [])).parquet(folder)
        found = matching(self.spark, folder, "part=*/event_date=*" if by_day else "part=*")
        parts = []
        for path in found:
            part, _, day = path.partition("/")
            parts.append(Part(table, day.partition("=")[2] or None, f"{write}/{part}", (part.partition("=")[2],)))
        return parts

    def _write_load(self, df: DataFrame, table: str, schema: str, load_id: str, by_day: bool = False, apart: bool = False) -> None:
        """Write one load's rows in the table's column order, in place of all rows of that load.

        With ``apart``, each delivery (``file_id``) is a load of its own within the set ``load_id``.
        """
        if not re.fullmatch(r"[A-Za-z0-9_.@-]+", load_id):
            raise ValueError(f"a load_id has only letters, digits, '_', '.', '@' and '-', not {load_id!r}")
        named = F.concat(F.lit(load_id + OF_SET), "file_id") if apart else F.lit(load_id)
        rows = df.withColumn("load_id", named).select(*StructType.fromDDL(schema).names, named.alias("part"))
        with self.change():
            old = [p for p in self.parts(table) if any(belongs(load, load_id) for load in p.loads)]
            shared = [p for p in old if not all(belongs(load, load_id) for load in p.loads)]
            new = self.write_parts(rows, table, by_day)
            if shared:  # merged files also hold other loads
                others = self.rows(shared, schema).where(
                    (F.col("load_id") != load_id) & ~F.col("load_id").startswith(load_id + OF_SET)
                )
                new += self.rewrite(others, shared, by_day, without=load_id)
            self.swap(old, new)

    def rewrite(self, rows: DataFrame, old: list[Part], by_day: bool, without: str | None = None) -> list[Part]:
        """Write ``rows``, all that is left of the parts ``old`` of one table, to one new folder for each day."""
        loads: dict[str | None, set[str]] = {}
        for part in old:
            loads.setdefault(part.day, set()).update(x for x in part.loads if without is None or not belongs(x, without))
        new = self.write_parts(rows.withColumn("part", F.lit("merged")), old[0].table, by_day)
        return [p._replace(loads=tuple(sorted(loads[p.day]))) for p in new]

    def write_facts(self, facts: DataFrame, feed: Feed, load_id: str, apart: bool = False, gather: bool = False) -> None:
        """Store one load's fact rows (any lineage columns they lack are NULL).

        With ``gather``, the rows that many tasks have for a day are brought together first and make few files.
        """
        table, schema = fact_table(feed)
        df = facts.withColumn("event_date", event_date("DateTime_Key"))
        for field in StructType.fromDDL(schema).fields:
            if field.name not in df.columns:
                df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
        if gather:
            df = df.hint("rebalance", "event_date")
        self._write_load(df, table, schema, load_id, by_day=True, apart=apart)

    def write_reading_rejects(self, rejected: DataFrame, feed: Feed, load_id: str) -> None:
        schema = RADIO_REJECT_SCHEMA if feed is RADIO else RF_REJECT_SCHEMA
        self._write_load(rejected, "radio_rejects" if feed is RADIO else "rf_rejects", schema, load_id)

    def write_line_rejects(self, rejected: DataFrame, load_id: str, apart: bool = False) -> None:
        self._write_load(rejected, "line_rejects", LINE_REJECT_SCHEMA, load_id, apart=apart)

    def write_file_rejects(self, rejected: DataFrame, load_id: str, apart: bool = False) -> None:
        self._write_load(rejected, "file_rejects", FILE_REJECT_SCHEMA, load_id, apart=apart)

    def write_loads(self, report: DataFrame, load_id: str, apart: bool = False) -> None:
        self._write_load(report, "loads", LOAD_SCHEMA, load_id, apart=apart)

    def remove_deliveries(self, gone: DataFrame) -> list[dt.date]:
        """Remove the facts and rejected lines that the deliveries ``gone`` (load_id, file_id) left.

        Returns the days that lost facts.  Only the folders of the loads concerned are
        read, and only those that hold some of the deliveries are written anew.
        """
        names = {r["load_id"] for r in gone.select("load_id").distinct().collect()}  # at most one for each load
        days: set[str] = set()
        with self.change():
            for table, schema, by_day in (
                ("radio_facts", RADIO_FACT_SCHEMA, True),
                ("rf_facts", RF_FACT_SCHEMA, True),
                ("line_rejects", LINE_REJECT_SCHEMA, False),
            ):
                parts = [p for p in self.parts(table) if names & set(p.loads)]
                place = ["write", "part", *(["event_date"] if by_day else [])]
                held = self.rows(parts, f"{schema}, write string, part string") if parts else None
                hit = held.join(gone, ["load_id", "file_id"], "left_semi").select(*place).distinct().collect() if parts else []
                found = {tuple(str(value) for value in row) for row in hit}
                old = [p for p in parts if tuple(x.partition("=")[2] for x in p.path.split("/")[1:]) in found]
                if old:
                    left = self.rows(old, schema).join(gone, ["load_id", "file_id"], "left_anti")
                    self.swap(old, self.rewrite(left, old, by_day))
                    days |= {p.day for p in old if by_day}
        return sorted(dt.date.fromisoformat(day) for day in days)

    def fact_folders(self, day: dt.date) -> set[str]:
        """The folders that hold a day's facts, of both feeds."""
        return {p.folder for feed in (RADIO, RF) for p in self.parts(fact_table(feed)[0]) if p.day == str(day)}

    def replace_kpi_days(
        self, kpis: DataFrame, grain: str, days: Collection[dt.date] | None = None, from_facts: bool = False
    ) -> None:
        """Replace the days present in ``kpis``, and all of ``days``, in the ``grain`` KPI table; other days stay.

        ``from_facts`` says that ``kpis`` take in all facts that the store has for their days.
        """
        table = f"kpi_{grain}"
        df = kpis.select(*KPI_COLUMNS, event_date("DateTime_Key").alias("event_date"), F.lit("current").alias("part"))
        with self.change():
            # a day's rows come from many tasks; together they make few files
            new = self.write_parts(df.hint("rebalance", "event_date"), table, by_day=True)
            replaced = {p.day for p in new} | {str(day) for day in days or ()}
            old = [p for p in self.parts(table) if p.day in replaced]
            built_from = {p.day: self.fact_folders(dt.date.fromisoformat(p.day)) if from_facts else () for p in new}
            self.swap(old, [p._replace(loads=tuple(sorted(built_from[p.day]))) for p in new])

    def write_kpi_changes(self, changes: DataFrame, load_id: str) -> None:
        """Store what load ``load_id`` changed in the hourly KPIs."""
        self._write_load(changes, "kpi_changes", KPI_CHANGE_SCHEMA, load_id)

    def append_kpi_snapshot(self, kpis: DataFrame, grain: str, load_id: str) -> None:
        """Add ``kpis`` as load ``load_id``'s snapshot; earlier snapshots stay served."""
        df = kpis.select(*KPI_COLUMNS).withColumn("event_date", event_date("DateTime_Key"))
        self._write_load(df, f"kpi_{grain}_snapshots", KPI_SNAPSHOT_SCHEMA, load_id, by_day=True)
