"""Physical plans: no Python in any query, narrow feed transforms, pushed-down scans and pruned refreshes."""

from __future__ import annotations

import pytest

from linkkpi.feeds import RADIO, RF
from linkkpi.operators.facts import classify, facts
from linkkpi.plans import jobs
from linkkpi.plans.load import classified_lines, load_deliveries, load_readings
from linkkpi.plans.refresh import refresh_days
from linkkpi.sinks.store import Store, fact_table
from linkkpi.sources.inbox import with_status
from linkkpi.sources.tables import deliveries, readings


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


LAZY_JOBS = [
    "radio_filter", "rf_filter", "network_sid", "datetime_key", "radio_link", "radio_tid", "radio_far_end_tid",
    "radio_slot_explode", "rf_slot_port", "radio_rejects", "rf_rejects", "load_row_counts", "link_join",
    "kpi_hourly_legacy_swap", "kpi_daily_legacy_swap", "fresh_hourly_by_alias", "fresh_hourly_by_type",
    "fresh_daily_by_alias", "fresh_daily_by_type", "hourly_by_alias", "hourly_by_type", "daily_by_alias",
    "daily_by_type", "legacy_snapshot_conflicts", "feed_route", "feed_validate", "feed_scan",
    "inbox_radio_facts", "inbox_rf_facts", "inbox_row_rejects", "repeat_files",
]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, tiny_tables, name):
    text = plan_text(getattr(jobs, f"{name}_job")(spark, tiny_tables))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, name


@pytest.mark.parametrize("feed", [RADIO, RF])
def test_feed_transform_has_no_shuffle(spark, tiny_tables, feed):
    text = plan_text(facts(classify(readings(spark, tiny_tables, feed), feed), feed))
    assert "Exchange" not in text
    # Operators inside whole-stage code generation print with a "*(stage id)" prefix.
    assert "*(" in text


def test_scan_reads_only_needed_columns(spark, tiny_tables):
    df = jobs.radio_filter_job(spark, tiny_tables)
    text = plan_text(df)
    assert "ReadSchema: struct<FailureDescription:string>" in text


def test_kpi_join_needs_no_shuffle_after_reduction(spark, tiny_tables):
    """Both sides are reduced on the join keys; the join itself adds no exchange."""
    from linkkpi.operators.kpi import reduced_link_join

    rf = facts(classify(readings(spark, tiny_tables, RF), RF), RF)
    radio = facts(classify(readings(spark, tiny_tables, RADIO), RADIO), RADIO)
    plan = reduced_link_join(rf, radio)._jdf.queryExecution().executedPlan()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        static = reduced_link_join(rf, radio)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan is not None
    assert static.count("Exchange hashpartitioning") == 2
    # only the radio side is aggregated: the RF rows are held in no table of their own
    lines = static.splitlines()
    assert not [x for x in lines if "Aggregate" in x and "RFInputPower" in x]
    assert [x for x in lines if "Aggregate" in x and "MaxRxLevel" in x]


def test_repeated_rows_leave_the_kpis_as_they_are(spark, tiny_tables):
    from linkkpi.operators.kpi import kpi_hourly

    rf = facts(classify(readings(spark, tiny_tables, RF), RF), RF)
    radio = facts(classify(readings(spark, tiny_tables, RADIO), RADIO), RADIO)
    once = kpi_hourly(rf, radio).collect()
    assert once and sorted(map(str, kpi_hourly(rf.union(rf), radio.union(radio)).collect())) == sorted(map(str, once))


def test_refresh_reads_only_touched_days(spark, tiny_tables, work_dir):
    store = Store(spark, work_dir)
    load_readings(readings(spark, tiny_tables, RADIO), RADIO, store, "history")
    load_readings(readings(spark, tiny_tables, RF), RF, store, "history")
    days = store.fact_days("history")
    refresh_days(store, days[3:5])
    assert {p.day for p in store.parts("kpi_hourly")} == {str(day) for day in days[3:5]}
    for feed in (RADIO, RF):
        files = store.facts(feed, days[3:5]).inputFiles()
        assert files and all(f"event_date={days[3]}" in f or f"event_date={days[4]}" in f for f in files)


def test_file_lines_do_not_carry_the_body(spark, tiny_tables):
    """The explode keeps only per-file fields; re-reading the body per line would grow with the square of its size."""
    from linkkpi.sources.inbox import accepted, data_lines
    from linkkpi.sources.tables import deliveries

    text = plan_text(data_lines(accepted(deliveries(spark, tiny_tables))))
    generate = next(line for line in text.splitlines() if "Generate posexplode" in line)
    assert "body#" not in generate


def test_header_is_found_once_for_all_its_required_columns(spark, tiny_tables):
    text = plan_text(jobs.feed_validate_job(spark, tiny_tables))
    assert "regexp_extract(substring_index(" in text and "lambda" not in text


def test_files_are_dealt_out_before_they_are_cut_into_lines(spark, tiny_tables, work_dir):
    """One task reads the whole table of files; the lines of each day still end up in one file."""
    arrived = deliveries(spark, tiny_tables)
    for feed in (RADIO, RF):
        text = plan_text(classified_lines(with_status(arrived), feed))
        assert text.index("Generate posexplode") < text.index("Exchange hashpartitioning(file_id")
    store = Store(spark, work_dir)
    load_deliveries(arrived, store, "inbox")
    for feed in (RADIO, RF):
        assert len(store.facts(feed).inputFiles()) == len(store.parts(fact_table(feed)[0]))


def test_building_a_frame_starts_no_job(spark, tiny_tables):
    """Transforms only declare their plan; the caller's action runs it."""
    from linkkpi.sources.inbox import accepted, data_lines
    from linkkpi.sources.tables import deliveries

    spark.sparkContext.setJobGroup("declare-only", "no job may start")
    try:
        jobs.link_join_job(spark, tiny_tables)
        data_lines(accepted(deliveries(spark, tiny_tables)))
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("declare-only")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
