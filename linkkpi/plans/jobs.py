"""Runnable jobs over a folder of landed tables.

Every function takes ``(spark, tables_dir)`` -- ``tables_dir`` holds
``radio_readings``, ``rf_readings``, ``feed_files``, ``agg_slot_hourly`` and
``agg_slot_daily`` as ``<name>.parquet`` -- and returns a DataFrame.  Jobs
that store tables or files write them under a fresh folder in the cluster's
shared folder (``spark.checkpoint.dir``) and return what they wrote, read
back.  The other jobs are lazy transforms: nothing runs until the caller
acts on the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkkpi.feeds import KPI_COLUMNS, RADIO, RF, Feed
from linkkpi.operators import kpi as kpi_ops
from linkkpi.operators import legacy, network, reports, resilience
from linkkpi.operators.audit import repeat_files
from linkkpi.operators.facts import classify, facts, rejects, row_counts
from linkkpi.plans.load import classified_lines, line_rejects, load_deliveries, load_readings, repeat_flags, run_together
from linkkpi.plans.merge import fact_files, merge_files
from linkkpi.plans.recovery import recover
from linkkpi.plans.refresh import cut_over, load_arrivals, load_corrections, refresh_days
from linkkpi.session import new_work_dir, saved
from linkkpi.sinks.export import read_staging_csv, staging_lines, write_json_lines, write_staging_csv
from linkkpi.sinks.store import KPI_CHANGE_SCHEMA, Store, fact_table
from linkkpi.sources import inbox
from linkkpi.sources.tables import deliveries, read_table, readings

HISTORY_LOAD = "history"
INBOX_LOAD = "inbox"
REDELIVERED_LOAD = "redelivered"
RECOVERED_LOAD = "recovered"


def _store(spark: SparkSession, purpose: str) -> Store:
    return Store(spark, new_work_dir(spark, purpose))


def _facts_in_flight(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    return facts(classify(readings(spark, tables_dir, feed), feed), feed)


# -- per-value reports over the readings tables ---------------------------------


def radio_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.radio_filter_report(readings(spark, tables_dir, RADIO))


def rf_filter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rf_filter_report(readings(spark, tables_dir, RF))


def network_sid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.network_sid_report(readings(spark, tables_dir, RADIO), readings(spark, tables_dir, RF))


def datetime_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.datetime_key_report(readings(spark, tables_dir, RADIO), readings(spark, tables_dir, RF))


def radio_link_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.radio_link_report(readings(spark, tables_dir, RADIO))


def radio_tid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.radio_tid_report(readings(spark, tables_dir, RADIO))


def radio_far_end_tid_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.radio_far_end_tid_report(readings(spark, tables_dir, RADIO))


def radio_slot_explode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.radio_slot_report(readings(spark, tables_dir, RADIO))


def rf_slot_port_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rf_slot_port_report(readings(spark, tables_dir, RF))


# -- fact loads of the readings tables --------------------------------------------


def _fact_load(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    store = _store(spark, f"{feed.name}-fact-load")
    load_readings(readings(spark, tables_dir, feed), feed, store, HISTORY_LOAD)
    return store.facts(feed).select(*feed.fact_columns)


def radio_fact_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load radio facts into a fact table partitioned by day and quarantine rejects; return the facts."""
    return _fact_load(spark, tables_dir, RADIO)


def rf_fact_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load RF facts into a fact table partitioned by day and quarantine rejects; return the facts."""
    return _fact_load(spark, tables_dir, RF)


def radio_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(classify(readings(spark, tables_dir, RADIO), RADIO), RADIO)


def rf_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejects(classify(readings(spark, tables_dir, RF), RF), RF)


def load_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_feed = [row_counts(classify(readings(spark, tables_dir, f), f), f) for f in (RADIO, RF)]
    return per_feed[0].unionByName(per_feed[1])


# -- join and KPIs -------------------------------------------------------------------


def link_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.link_join(_facts_in_flight(spark, tables_dir, RF), _facts_in_flight(spark, tables_dir, RADIO))


def unpaired_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, element and feed, the fact rows that found no partner in the other feed."""
    return kpi_ops.unpaired_facts(_facts_in_flight(spark, tables_dir, RF), _facts_in_flight(spark, tables_dir, RADIO))


def ne_type_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Types only one feed gives an element, in hours when both feeds report it."""
    return kpi_ops.ne_type_conflicts(_facts_in_flight(spark, tables_dir, RF), _facts_in_flight(spark, tables_dir, RADIO))


def _hourly_in_flight(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.kpi_hourly(_facts_in_flight(spark, tables_dir, RF), _facts_in_flight(spark, tables_dir, RADIO))


def build_history(spark: SparkSession, tables_dir: str, store: Store) -> Store:
    """Load both readings tables as the history load and build the KPI tables from them."""
    with store.change():
        _load_history(spark, tables_dir, store)
        refresh_days(store)
    return store


def _load_history(spark: SparkSession, tables_dir: str, store: Store) -> None:
    with store.change():
        run_together(
            *[
                (lambda f=feed: load_readings(readings(spark, tables_dir, f), f, store, HISTORY_LOAD))
                for feed in (RADIO, RF)
            ]
        )


def _built_store(spark: SparkSession, tables_dir: str, purpose: str) -> Store:
    return build_history(spark, tables_dir, _store(spark, purpose))


def kpi_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the hourly (and daily) KPI tables from both readings tables; return hourly."""
    return _built_store(spark, tables_dir, "kpi").kpis("hourly").select(*KPI_COLUMNS)


def kpi_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the hourly and daily KPI tables from both readings tables; return daily."""
    return _built_store(spark, tables_dir, "kpi").kpis("daily").select(*KPI_COLUMNS)


def kpi_hourly_legacy_swap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.legacy_swap(_hourly_in_flight(spark, tables_dir))


def kpi_daily_legacy_swap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.legacy_swap(kpi_ops.kpi_daily_from_hourly(_hourly_in_flight(spark, tables_dir)))


def fresh_hourly_by_alias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(_hourly_in_flight(spark, tables_dir), "NeAlias")


def fresh_hourly_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(_hourly_in_flight(spark, tables_dir), "NeType")


def fresh_daily_by_alias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(kpi_ops.kpi_daily_from_hourly(_hourly_in_flight(spark, tables_dir)), "NeAlias")


def fresh_daily_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(kpi_ops.kpi_daily_from_hourly(_hourly_in_flight(spark, tables_dir)), "NeType")


# -- the state of the network ----------------------------------------------------------


def missing_feed_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarter hours for which a source delivered no file of a feed, over landed and delivered files."""
    names = deliveries(spark, tables_dir).select("file_name")
    for feed in (RADIO, RF):
        names = names.union(readings(spark, tables_dir, feed).select("source_file"))
    return network.missing_feed_files(names)


def link_outages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each radio link's outages; failures that the KPIs leave out count too."""
    return network.link_outages(readings(spark, tables_dir, RADIO))


def element_register_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every spelling of an element's alias in either feed, with the element it names."""
    columns = ("NeAlias", "NeType", "Time")
    both = readings(spark, tables_dir, RADIO).select(*columns).union(readings(spark, tables_dir, RF).select(*columns))
    return network.element_register(both)


def network_islands_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which elements hang together through radio links."""
    return network.network_islands(_facts_in_flight(spark, tables_dir, RADIO), element_register_job(spark, tables_dir))


def _radio_links(spark: SparkSession, tables_dir: str, register: DataFrame) -> DataFrame:
    return resilience.radio_links(_facts_in_flight(spark, tables_dir, RADIO), register)


def single_points_of_failure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements whose loss would split their island."""
    return resilience.single_points_of_failure(_radio_links(spark, tables_dir, element_register_job(spark, tables_dir)))


def outage_reach_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Elements that link outages cut off from the main part of their island, and when."""
    register = saved(element_register_job(spark, tables_dir).select("NeAlias", "element"), "register")
    named = readings(spark, tables_dir, RADIO).join(register, "NeAlias").withColumn("NeAlias", F.col("element"))
    outages = network.link_outages(named).withColumnRenamed("NeAlias", "element")
    return resilience.outage_reach(_radio_links(spark, tables_dir, register), outages)


def hop_level_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the received levels at both ends of each radio hop compare."""
    return network.hop_level_balance(_facts_in_flight(spark, tables_dir, RADIO))


def deviation_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each element's daily deviation drifts over the days."""
    return network.deviation_trend(kpi_ops.kpi_daily_from_hourly(_hourly_in_flight(spark, tables_dir)))


def fade_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How deep each slot's received level fades below its usual level."""
    return network.fade_profile(_facts_in_flight(spark, tables_dir, RADIO))


# -- the legacy KPI stores -------------------------------------------------------------


def hourly_by_alias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(read_table(spark, tables_dir, "agg_slot_hourly"), "NeAlias")


def hourly_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(read_table(spark, tables_dir, "agg_slot_hourly"), "NeType")


def daily_by_alias_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(read_table(spark, tables_dir, "agg_slot_daily"), "NeAlias")


def daily_by_type_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi_ops.rollup(read_table(spark, tables_dir, "agg_slot_daily"), "NeType")


def kpi_records_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the legacy hourly rollup by element as JSON lines; return the records."""
    records = kpi_ops.kpi_records(kpi_ops.rollup(read_table(spark, tables_dir, "agg_slot_hourly"), "NeAlias"))
    out = new_work_dir(spark, "kpi-records")
    write_json_lines(records, out)
    written = spark.read.text(out)
    return written.select(
        F.to_timestamp_ntz(F.get_json_object("value", "$.DateTime_Key")).alias("DateTime_Key"),
        F.get_json_object("value", "$.NeAlias").alias("NeAlias"),
        F.col("value").alias("record"),
    )


def legacy_kpi_migrate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write both legacy stores, deduplicated and relabelled, into new KPI tables; return the rows."""
    migrated = legacy.migrate(
        read_table(spark, tables_dir, "agg_slot_hourly"), read_table(spark, tables_dir, "agg_slot_daily")
    )
    store = _store(spark, "legacy-migrate")
    for grain in ("hourly", "daily"):
        store.append_kpi_snapshot(migrated.filter(F.col("grain") == grain), grain, "legacy")
    return store.kpis("hourly", snapshots=True).select(F.lit("hourly").alias("grain"), *KPI_COLUMNS).unionByName(
        store.kpis("daily", snapshots=True).select(F.lit("daily").alias("grain"), *KPI_COLUMNS)
    )


def legacy_snapshot_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return legacy.snapshot_conflicts(
        read_table(spark, tables_dir, "agg_slot_hourly"), read_table(spark, tables_dir, "agg_slot_daily")
    )


# -- delivered files -----------------------------------------------------------------------


def feed_route_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.route(deliveries(spark, tables_dir))


def feed_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.validate(deliveries(spark, tables_dir))


def feed_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inbox.scan(deliveries(spark, tables_dir))


def _inbox_facts(spark: SparkSession, tables_dir: str, feed: Feed) -> DataFrame:
    lines = classified_lines(inbox.with_status(deliveries(spark, tables_dir)), feed)
    return facts(lines, feed, ("file_id", "line_no")).select("file_id", "line_no", *feed.fact_columns)


def inbox_radio_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inbox_facts(spark, tables_dir, RADIO)


def inbox_rf_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _inbox_facts(spark, tables_dir, RF)


def inbox_row_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    status = inbox.with_status(deliveries(spark, tables_dir))
    radio = line_rejects(classified_lines(status, RADIO), RADIO)
    return radio.unionByName(line_rejects(classified_lines(status, RF), RF))


def inbox_batch_load_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery (repeats too) into a new store; return the per-delivery report."""
    store = _store(spark, "inbox-batch")
    report = load_deliveries(deliveries(spark, tables_dir), store, INBOX_LOAD)
    return report.drop("arrived_at")


def repeat_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_files(deliveries(spark, tables_dir))


def staging_csv_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one staging CSV per loaded input name; return the written lines, read back."""
    out = new_work_dir(spark, "staging-csv")
    write_staging_csv(staging_lines(deliveries(spark, tables_dir)), out)
    return read_staging_csv(spark, out)


def _history_plus_inbox(spark: SparkSession, tables_dir: str) -> tuple[Store, list[dt.date]]:
    """History facts and KPIs, then every delivery loaded and its touched days refreshed."""
    store = _built_store(spark, tables_dir, "touched-days")
    with store.change():
        load_deliveries(deliveries(spark, tables_dir), store, INBOX_LOAD)
        touched = store.fact_days(INBOX_LOAD)
        refresh_days(store, touched)
    return store, touched


def inbox_touched_days_hourly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, touched = _history_plus_inbox(spark, tables_dir)
    return store.kpis("hourly", days=touched).select(*KPI_COLUMNS)


def inbox_touched_days_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    store, touched = _history_plus_inbox(spark, tables_dir)
    return store.kpis("daily", days=touched).select(*KPI_COLUMNS)


def kpi_store_cutover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the KPIs from all landed and delivered readings, and keep the legacy stores' rows for other days."""
    store, _ = _history_plus_inbox(spark, tables_dir)
    hourly, daily = (read_table(spark, tables_dir, f"agg_slot_{grain}") for grain in ("hourly", "daily"))
    return cut_over(store, legacy.settled(hourly, daily))


def _store_of_single_deliveries(spark: SparkSession, tables_dir: str, purpose: str) -> Store:
    """Every delivery, repeats too, loaded as a load of its own."""
    store = _store(spark, purpose)
    load_deliveries(deliveries(spark, tables_dir), store, INBOX_LOAD, apart=True)
    return store


def fact_store_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and day, the rows and files that single deliveries left in the fact tables."""
    return fact_files(_store_of_single_deliveries(spark, tables_dir, "growth")).drop("level_sum")


def fact_store_compaction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge each day's files; return what the merged tables hold and the number of files before and after."""
    store = _store_of_single_deliveries(spark, tables_dir, "merge")
    before = fact_files(store).select("feed", "event_date", F.col("files").alias("files_before"))
    merge_files(store)
    return (
        fact_files(store).join(before, ["feed", "event_date"])
        .select("feed", "event_date", "fact_rows", "deliveries", "level_sum", "files_before", F.col("files").alias("files_after"))
    )


def redelivery_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load each file name's first delivery, then the repeated ones as corrections.

    Returns the hourly KPIs over the facts then in place, with the number of reading pairs behind each.
    """
    store = _built_store(spark, tables_dir, "corrections")
    arrived = saved(deliveries(spark, tables_dir).repartition("file_id"), "arrivals")  # in many parts, as both loads read it
    repeats = saved(repeat_flags(arrived, store.loads()).filter("repeat").select("file_id"), "repeats")
    load_corrections(arrived.join(repeats, "file_id", "left_anti"), store, INBOX_LOAD)
    load_corrections(arrived.join(repeats, "file_id", "left_semi"), store, REDELIVERED_LOAD)
    hourly = store.kpis("hourly").select(*KPI_COLUMNS)
    return kpi_ops.with_pairs(hourly, store.facts(RF), store.facts(RADIO))


def kpi_change_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each date of arrival, the hourly KPI rows that its deliveries added, changed or removed."""
    store = _built_store(spark, tables_dir, "changes")
    load_arrivals(deliveries(spark, tables_dir), store)
    return store.read("kpi_changes", KPI_CHANGE_SCHEMA).drop("load_id")


def quarantine_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all deliveries, then recover what can be mended of those rejected; return the recovered facts."""
    store, _ = _history_plus_inbox(spark, tables_dir)
    recover(deliveries(spark, tables_dir), saved(element_register_job(spark, tables_dir), "register"), store, RECOVERED_LOAD)
    columns = ("file_id", "line_no", "feed", "DateTime_Key", "NeAlias", "NeType", "Slot", "Port", "level")
    radio, rf = (
        store.read(*fact_table(f), load_id=RECOVERED_LOAD)
        .withColumn("feed", F.lit(f.name))
        .withColumnRenamed(f.measure, "level")
        .select(*columns)
        for f in (RADIO, RF)
    )
    return radio.union(rf)


def _append_mode_store(spark: SparkSession, tables_dir: str) -> Store:
    """Legacy-style snapshots: after the history load and after the inbox load, the recomputed
    hourly KPIs of the days each touched are appended."""
    store = _store(spark, "kpi-append")
    _load_history(spark, tables_dir, store)
    refresh_days(store, store.fact_days(HISTORY_LOAD), mode="append", load_id=HISTORY_LOAD)
    load_deliveries(deliveries(spark, tables_dir), store, INBOX_LOAD)
    refresh_days(store, store.fact_days(INBOX_LOAD), mode="append", load_id=INBOX_LOAD)
    return store


def kpi_hourly_append_mode_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored hourly snapshot with its load, after the history load and the inbox load."""
    return _append_mode_store(spark, tables_dir).kpis("hourly", snapshots=True).select(*KPI_COLUMNS, "load_id")


def stale_deviation_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly keys whose deviation, as append mode serves it, differs from the one over all facts."""
    store = _append_mode_store(spark, tables_dir)
    current = kpi_ops.kpi_hourly(store.facts(RF), store.facts(RADIO))
    return kpi_ops.stale_deviations(store.kpis("hourly", snapshots=True), current)
