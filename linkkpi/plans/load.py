"""Loading: landed readings and delivered files into the store.

``load_readings`` turns a landed readings table into typed facts plus a
quarantine of rejected rows.  ``load_deliveries`` does the whole inbox job
for a set of deliveries -- route, validate, scan, transform, and append both
feeds' facts, the rejected lines and files, and one audit row per delivery.
The streaming ingest calls ``load_deliveries`` once per micro-batch; a batch
load calls it once for everything.

Running a load again under the same ``load_id`` replaces all it wrote before.  Its tables
change together: readers of the store see the whole load or nothing of it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import InheritableThread, StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkkpi.feeds import FEEDS, Feed
from linkkpi.operators.facts import FACT, REJECT_REASONS, classify, fact_rows_per_reading, facts, rejects
from linkkpi.sinks.store import OF_SET, Store
from linkkpi.sources.deliveries import folder_lines
from linkkpi.sources.inbox import data_lines, readings_from_lines, with_fields, with_status

READING_LINEAGE = ("source_file", "line_no")
LINE_LINEAGE = ("file_id", "line_no")


def run_together(*actions: Callable[[], object]) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of them.

    A small load leaves most cores idle in each of its jobs, so its writes
    overlap instead.  The threads inherit the caller's job-local properties
    (job group, scheduler pool, stream batch).  The first error is raised once
    every write has finished.
    """
    if len(actions) == 1:
        actions[0]()
        return
    errors: list[BaseException] = []

    def guarded(action: Callable[[], object]) -> None:
        try:
            action()
        except BaseException as err:
            errors.append(err)

    threads = [InheritableThread(target=guarded, args=(action,)) for action in actions]
    for thread in threads:
        thread.start()
    for thread in threads:
        thread.join()
    if errors:
        raise errors[0]


def load_readings(readings: DataFrame, feed: Feed, store: Store, load_id: str) -> None:
    """Append a landed readings table's facts and quarantine its rejected rows."""
    classified = classify(readings, feed)
    with store.change():
        run_together(
            lambda: store.write_facts(facts(classified, feed, READING_LINEAGE), feed, load_id),
            lambda: store.write_reading_rejects(rejects(classified, feed), feed, load_id),
        )


def classified_lines(deliveries_with_status: DataFrame, feed: Feed, lines: DataFrame | None = None) -> DataFrame:
    """Data lines of loaded deliveries of ``feed``, classified like landed readings.

    They come from the deliveries' bodies, or from ``lines`` if those were read apart.  A line whose field count differs from its header's is rejected first; a
    NULL field then only means the file has no such column.
    """
    of_feed = (F.col("status") == "loaded") & (F.col("feed") == feed.name)
    if lines is None:
        # one task may read thousands of files, so they are dealt out before they are cut into lines
        data = data_lines(deliveries_with_status.where(of_feed).repartition("file_id"))
    else:
        data = with_fields(lines.where(of_feed))
    readings = readings_from_lines(data, feed)
    return classify(readings, feed, nulls_are_short_rows=False, first_reason=F.col("_line_reason"))


def line_rejects(classified: DataFrame, feed: Feed) -> DataFrame:
    return classified.filter(F.col("outcome").isin(*REJECT_REASONS)).select(
        "file_id", "line_no", F.lit(feed.name).alias("feed"), F.col("outcome").alias("reason"), "line"
    )


def line_counts(classified: DataFrame, feed: Feed) -> DataFrame:
    """Per delivery: non-empty data lines, rejected lines and fact rows."""
    outcome = F.col("outcome")
    return classified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.when(outcome.isin(*REJECT_REASONS), 1)).alias("rejected_rows"),
        F.coalesce(F.sum(F.when(outcome == FACT, fact_rows_per_reading(feed))), F.lit(0))
        .cast("bigint")
        .alias("fact_rows"),
    )


def repeat_flags(deliveries: DataFrame, earlier_names: DataFrame) -> DataFrame:
    """``file_id`` and ``repeat``: the name had an earlier delivery, in this set or among ``earlier_names``.

    Within the set, deliveries of a name are ordered by arrival, then id.
    Only ids, names and times are compared, so a name delivered many times
    costs one task a sort of small rows, never of file bodies.
    """
    order = Window.partitionBy("file_name").orderBy("arrived_at", "file_id")
    copies = deliveries.select("file_id", "file_name", (F.row_number().over(order) > 1).alias("_later_copy"))
    seen = earlier_names.select("file_name").distinct().withColumn("_seen", F.lit(True))
    return copies.join(seen, "file_name", "left").select(
        "file_id", (F.col("_later_copy") | F.coalesce(F.col("_seen"), F.lit(False))).alias("repeat")
    )


def _columns_to_write(classified: DataFrame, feed: Feed) -> DataFrame:
    """What facts, rejects and counts need of classified lines; a line's text only if it is rejected."""
    unused = [c for c in feed.reading_columns if c == feed.measure or c not in feed.fact_columns]
    text = F.when(F.col("outcome").isin(*REJECT_REASONS), F.col("line"))
    return classified.withColumn("line", text).drop("header", "fields", "_line_reason", *unused)


def load_deliveries(
    deliveries: DataFrame,
    store: Store,
    load_id: str,
    *,
    skip_repeats: bool = False,
    apart: bool = False,
    lines: DataFrame | None = None,
    repeats: DataFrame | None = None,
) -> DataFrame:
    """Load a set of deliveries as one load and return its per-delivery report.

    Writes both feeds' facts, the rejected lines with their reasons, the
    rejected files with their missing columns and one ``loads`` row per
    delivery.  With ``skip_repeats`` a file name loaded by an earlier load, or
    earlier in this set, is recorded as 'skipped' and loads nothing;
    otherwise every delivery loads and repeats are only flagged.

    With ``apart``, one run loads every delivery as a load of its own, named
    ``<load_id>@<file_id>``.  Each has its own files and can be loaded again alone.

    ``lines`` holds the lines of files that are read in blocks (``folder_lines``); the
    deliveries' bodies are then only their headers.  ``repeats`` (file_id, repeat) says
    which names came before, where the caller knows; else the earlier loads are read.
    """
    with store.change():
        if repeats is None:
            same = (F.col("load_id") == load_id) | F.col("load_id").startswith(load_id + OF_SET)
            repeats = repeat_flags(deliveries, store.loads().where(~same))
        _load(deliveries, store, load_id, repeats, skip_repeats, apart, lines)
    return store.loads(load_id).drop("load_id")


def load_folder(folder: str, store: Store, load_id: str, *, skip_repeats: bool = False) -> DataFrame:
    """Load all raw files of a drop folder, of any size, as one load and return its per-delivery report."""
    files, lines = folder_lines(store.spark, folder)
    return load_deliveries(files, store, load_id, skip_repeats=skip_repeats, lines=lines)


def _load(
    deliveries: DataFrame,
    store: Store,
    load_id: str,
    flags: DataFrame,
    skip_repeats: bool,
    apart: bool,
    lines: DataFrame | None,
) -> None:
    files = with_status(deliveries)
    # bodies stay out of what is kept and joined: each feed's lines are read from the deliveries once
    status = kept = files.drop("body").join(flags, "file_id", "left").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if skip_repeats:
            status = status.withColumn("status", F.when(F.col("repeat"), F.lit("skipped")).otherwise(F.col("status")))
            repeats = status.where("repeat").select("file_id")
            files = files.join(repeats, "file_id", "left_anti")
            lines = lines.join(repeats, "file_id", "left_anti") if lines is not None else None
        per_feed = {
            feed.name: _columns_to_write(classified_lines(files, feed, lines), feed).persist(StorageLevel.MEMORY_AND_DISK)
            for feed in FEEDS
        }
        try:
            rejected_lines = line_rejects(per_feed[FEEDS[0].name], FEEDS[0])
            counts = line_counts(per_feed[FEEDS[0].name], FEEDS[0])
            for feed in FEEDS[1:]:
                rejected_lines = rejected_lines.unionByName(line_rejects(per_feed[feed.name], feed))
                counts = counts.unionByName(line_counts(per_feed[feed.name], feed))
            rejected_files = status.filter(F.col("status") == "rejected").select(
                "file_id", "file_name", "feed", "missing"
            )
            run_together(
                *[
                    (lambda f=feed: store.write_facts(facts(per_feed[f.name], f, LINE_LINEAGE), f, load_id, apart, gather=not apart))
                    for feed in FEEDS
                ],
                lambda: store.write_line_rejects(rejected_lines, load_id, apart),
                lambda: store.write_file_rejects(rejected_files, load_id, apart),
            )
            loaded = F.col("status") == "loaded"
            report = status.join(counts, "file_id", "left").select(
                "file_id",
                "file_name",
                "arrived_at",
                "feed",
                "status",
                *[
                    F.when(loaded, F.coalesce(F.col(c), F.lit(0))).cast("bigint").alias(c)
                    for c in ("data_lines", "rejected_rows", "fact_rows")
                ],
                "repeat",
            )
            store.write_loads(report, load_id, apart)
        finally:
            for df in per_feed.values():
                df.unpersist()
    finally:
        kept.unpersist()
