"""Keeping the KPI tables current.

The KPI join key includes the measurement time, so days are independent: a
day's KPIs depend only on that day's facts.  A refresh therefore recomputes
just the days some load touched, reading only those days' files, and replaces just
those days of the KPI tables.  Where a day only gained facts, its KPIs are brought up to
date from the new facts and those they pair with; where it lost some, they are built anew.  Data of any lateness is accepted; there is no watermark.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkkpi.feeds import KPI_COLUMNS, RADIO, RF
from linkkpi.functions import event_date
from linkkpi.operators.kpi import kpi_changes, kpi_daily_from_hourly, kpi_hourly, kpi_hourly_with_new_facts
from linkkpi.plans.load import load_deliveries
from linkkpi.session import saved
from linkkpi.sinks.store import KPI_SCHEMA, Store, fact_table


def load_and_refresh(store: Store, load_id: str, load: Callable[[], object], *, mode: str = "replace") -> None:
    """Run ``load``, which writes load ``load_id``, and refresh every day it touches, in one change of the store.

    If the load was there before, its earlier days are refreshed too: a
    corrected file may no longer hold them.
    """
    with store.change():
        days = store.fact_days(load_id)
        load()
        days = sorted({*days, *store.fact_days(load_id)})
        if days:
            refresh_days(store, days, mode=mode, load_id=load_id)


def superseded(store: Store, load_id: str) -> DataFrame:
    """``load_id`` and ``file_id`` of loaded deliveries that a later one replaces, for the file names of one load.

    Deliveries of a name are ordered by arrival, then id.  Of a delivery that was
    loaded more than once, one load counts.
    """
    loaded = store.loads().where("status = 'loaded'")
    names = store.loads(load_id).where("status = 'loaded'").select("file_name").distinct()
    rank = F.struct("arrived_at", "file_id", "load_id")
    copies = loaded.join(names, "file_name", "left_semi")
    latest = copies.groupBy("file_name").agg(F.max(rank).alias("latest"))
    return copies.join(latest, "file_name").filter(rank != F.col("latest")).select("load_id", "file_id")


def load_corrections(deliveries: DataFrame, store: Store, load_id: str) -> list[dt.date]:
    """Load deliveries, each in place of all that earlier deliveries of its file name left, and refresh the KPIs.

    KPIs are refreshed for the days of the new and of the removed facts, which are
    returned.  The outcome does not depend on how deliveries are grouped into loads.
    All tables change at once, so a load that fails midway changes nothing.
    """
    with store.change():
        days = {*store.fact_days(load_id)}
        load_deliveries(deliveries, store, load_id)
        days |= {*store.remove_deliveries(saved(superseded(store, load_id), "superseded")), *store.fact_days(load_id)}
        refresh_days(store, days)
    return sorted(days)


def load_arrivals(deliveries: DataFrame, store: Store) -> None:
    """Load deliveries as corrections, one calendar date of arrival after the other, and note what each changed.

    A date's facts, KPIs and rows of ``kpi_changes`` become current together, so readers see
    a date whole or not at all.  A run that stopped midway is resumed by running it again;
    it passes over the dates that are complete.
    """
    # stored in many parts once, as every date reads the files again
    deliveries = saved(deliveries.repartition("file_id"), "arrivals")
    arrived = F.to_date("arrived_at")
    dates = sorted(r[0] for r in deliveries.select(arrived).distinct().collect())  # at most the days of the calendar
    for date in dates:
        load_id = f"arrived-{date}"
        if any(load_id in p.loads for p in store.parts("loads")):
            continue
        with store.change():
            earlier = store.parts("kpi_hourly")
            days = {str(day) for day in load_corrections(deliveries.where(arrived == date), store, load_id)}
            before, after = (
                store.rows([p for p in parts if p.day in days], KPI_SCHEMA) for parts in (earlier, store.parts("kpi_hourly"))
            )
            store.write_kpi_changes(kpi_changes(before, after).withColumn("load_date", F.lit(date)), load_id)


def refresh_days(
    store: Store, days: Collection[dt.date] | None = None, *, mode: str = "replace", load_id: str | None = None
) -> None:
    """Bring hourly then daily KPIs of ``days`` (all days with facts when None) in line with the facts.

    Only the files of those days are listed and read.  ``mode='replace'`` replaces
    the days that are out of date in both KPI tables.  ``mode='append'`` recomputes all
    and adds them as load ``load_id``'s snapshot, keeping every earlier snapshot, as the
    legacy store did.
    """
    if mode not in ("replace", "append"):
        raise ValueError(f"mode must be 'replace' or 'append', not {mode!r}")
    if mode == "append" and not load_id:
        raise ValueError("append mode needs the load_id of the snapshot")
    with store.change():
        if mode == "replace":
            anew, grown = _outdated(store, store.fact_days() if days is None else days)
            hourly = []
            if anew:
                hourly.append(kpi_hourly(store.facts(RF, anew), store.facts(RADIO, anew)))
            if grown:
                hourly.append(_with_added_facts(store, grown))
            if hourly:
                days = [*anew, *grown]
                store.replace_kpi_days(reduce(DataFrame.unionByName, hourly), "hourly", days, from_facts=True)
                written = store.kpis("hourly", days=days).select(*KPI_COLUMNS)
                store.replace_kpi_days(kpi_daily_from_hourly(written), "daily", days)
        else:
            hourly = kpi_hourly(store.facts(RF, days), store.facts(RADIO, days))
            store.append_kpi_snapshot(hourly, "hourly", load_id)
            written = store.kpis("hourly", snapshots=True, days=days).where(F.col("load_id") == load_id)
            store.append_kpi_snapshot(kpi_daily_from_hourly(written.select(*KPI_COLUMNS)), "daily", load_id)


def _outdated(store: Store, days: Collection[dt.date]) -> tuple[list[dt.date], dict[dt.date, set[str]]]:
    """The days whose KPIs must be built anew, and those that only gained facts, with the folders of the new facts."""
    built_from = {p.day: set(p.loads) for p in store.parts("kpi_hourly")}
    anew, grown = [], {}
    for day in sorted(set(days)):
        known, current = built_from.get(str(day)), store.fact_folders(day)
        if not known or not known <= current:
            anew.append(day)
        elif known != current:
            grown[day] = current - known
    return anew, grown


def _with_added_facts(store: Store, grown: dict[dt.date, set[str]]) -> DataFrame:
    """Hourly KPIs of days that only gained facts."""
    added = {(str(day), folder) for day, folders in grown.items() for folder in folders}
    tables = [fact_table(feed) for feed in (RF, RADIO)]
    new = [store.rows([p for p in store.parts(t) if (p.day, p.folder) in added], schema) for t, schema in tables]
    return kpi_hourly_with_new_facts(
        store.kpis("hourly", days=grown), store.facts(RF, grown), store.facts(RADIO, grown), *new
    )


def cut_over(store: Store, legacy: DataFrame) -> DataFrame:
    """Fill the days for which the store has no KPIs with ``legacy`` KPI rows; return both tables' rows.

    ``legacy`` has ``grain`` and the KPI columns.  The result adds ``origin``: 'rebuilt' for days that the
    store had, else 'legacy'.  A later refresh replaces a legacy day as it does any other.
    """
    # at most the days of the calendar
    rebuilt = F.col("event_date").isin([dt.date.fromisoformat(p.day) for p in store.parts("kpi_hourly")])
    missing = legacy.withColumn("event_date", event_date("DateTime_Key")).where(~rebuilt)
    parts = []
    with store.change():
        for grain in ("hourly", "daily"):
            store.replace_kpi_days(missing.where(F.col("grain") == grain), grain)
            parts.append(store.kpis(grain).withColumn("grain", F.lit(grain)))
    origin = F.when(rebuilt, F.lit("rebuilt")).otherwise(F.lit("legacy")).alias("origin")
    return parts[0].unionByName(parts[1]).select("grain", *KPI_COLUMNS, origin)
