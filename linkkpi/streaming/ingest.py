"""Streaming ingest: load delivered files as they land and keep the KPI tables current.

One Structured Streaming query reads deliveries of both feeds, so the store
has a single writer.  Each micro-batch, in ``foreachBatch``:

1. loads its deliveries as one load whose ``load_id`` is derived from the
   checkpoint and the batch id -- facts, rejected lines and files, and the
   per-delivery audit rows all belong to that load, so a batch replayed after
   a failure replaces its own output instead of adding to it;
2. records as 'skipped' (and loads nothing for) any delivery whose file name
   an earlier delivery already had, in an earlier batch or earlier in this
   one by arrival time, then id;
3. recomputes the hourly and daily KPIs of the days the batch's facts fall
   on, over all facts of those days, and replaces (or, in append mode, adds
   a snapshot for) just those days.

All of a batch's tables change at once: readers see a batch whole or not at all,
and a batch that fails midway leaves the store as it was.

There is no watermark: data of any lateness is accepted, because the state
lives in the fact tables rather than in the stream.  Progress lives in the
checkpoint, so a stopped or crashed query resumes where it stopped, takes
files already present when it starts, and never loads a file twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from linkkpi.plans.load import load_deliveries
from linkkpi.plans.refresh import load_and_refresh
from linkkpi.session import saved
from linkkpi.sinks.store import Store
from linkkpi.sources.deliveries import folder_arrivals, folder_lines


def load_id_for(checkpoint: str, batch_id: int) -> str:
    """Load id of a micro-batch: stable across restarts of one checkpoint, distinct across checkpoints."""
    tag = hashlib.sha1(checkpoint.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"stream-{tag}-{batch_id:010d}"


def process_batch(batch: DataFrame, batch_id: int, store: Store, checkpoint: str, kpi_mode: str | None = "replace") -> None:
    """Load one micro-batch of deliveries and, unless ``kpi_mode`` is None, refresh the KPI days it touched."""
    load_id = load_id_for(checkpoint, batch_id)

    def load() -> None:
        load_deliveries(batch, store, load_id, skip_repeats=True)

    if kpi_mode:
        load_and_refresh(store, load_id, load, mode=kpi_mode)
    else:
        load()


def start_ingest(
    deliveries: DataFrame,
    store: Store,
    checkpoint: str,
    *,
    kpi_mode: str | None = "replace",
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the ingest query over a streaming DataFrame of deliveries.

    ``available_now=True`` processes everything present and stops (a
    scheduled, finite run); otherwise the query runs continuously, every
    ``processing_time`` if given.  With ``kpi_mode=None`` it only loads facts,
    and the KPIs can be refreshed by a job of their own.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, store, checkpoint, kpi_mode)

    return _start(deliveries, handle, checkpoint, kpi_mode, available_now, processing_time, query_name)


def _start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    kpi_mode: str | None,
    available_now: bool,
    processing_time: str | None,
    query_name: str | None,
) -> StreamingQuery:
    if kpi_mode not in ("replace", "append", None):
        raise ValueError(f"kpi_mode must be 'replace', 'append' or None, not {kpi_mode!r}")
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def with_repeats(arrivals: DataFrame) -> DataFrame:
    """A stream of ``folder_arrivals`` with ``repeat``: an earlier file had the same name.

    The names seen are the operator's state, kept in the stream's checkpoint and dealt out
    over its partitions, so a batch looks up its own names and reads no earlier loads.
    """

    def mark(_key: tuple, rows: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
        files = pd.concat(rows).sort_values(["arrived_at", "file_id"])
        files["repeat"] = [seen.exists] + [True] * (len(files) - 1)
        seen.update((True,))
        yield files

    schema = "file_id long, file_name string, arrived_at timestamp_ntz, path string, length long, repeat boolean"
    return arrivals.groupBy("file_name").applyInPandasWithState(
        mark, schema, "seen boolean", "append", GroupStateTimeout.NoTimeout
    )


def start_folder_ingest(
    folder: str,
    store: Store,
    checkpoint: str,
    *,
    kpi_mode: str | None = "replace",
    available_now: bool = False,
    processing_time: str | None = None,
    query_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the ingest of a drop folder (or a glob of folders) of raw files, of any size and number.

    The stream itself carries only file names.  Each name is loaded once, whichever folder it
    lands in, and new files are read line by line, in blocks.  The number of shuffle
    partitions at the first start stays that of the stream's state.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        load_id, files = load_id_for(checkpoint, batch_id), saved(batch, "arrivals")

        def load() -> None:
            new = [r["path"] for r in files.where("NOT repeat AND length > 0").select("path").collect()]  # one batch's files
            others = files.where("repeat OR length = 0").select("file_id", "file_name", "arrived_at", F.lit("").alias("body"))
            lines = None
            if new:
                found, lines = folder_lines(store.spark, new)
                others = found.unionByName(others)
            repeats = files.select("file_id", "repeat")
            load_deliveries(others, store, load_id, skip_repeats=True, lines=lines, repeats=repeats)

        if kpi_mode:
            load_and_refresh(store, load_id, load, mode=kpi_mode)
        else:
            load()

    arrivals = with_repeats(folder_arrivals(store.spark, folder, max_files_per_trigger))
    return _start(arrivals, handle, checkpoint, kpi_mode, available_now, processing_time, query_name)


def run_available(deliveries: DataFrame, store: Store, checkpoint: str, *, kpi_mode: str | None = "replace") -> None:
    """Process every delivery available now, then stop; re-raises a failed batch's error."""
    query = start_ingest(deliveries, store, checkpoint, kpi_mode=kpi_mode, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"ingest stopped with an error: {query.exception()}")
