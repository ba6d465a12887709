"""Recovering facts from quarantine: files and lines whose fault can be mended without guessing.

* A column that the header lacks is taken from the first name that differs only in case.
* A line with more or fewer fields than its header is read again with quoted fields.
* A file without NeType takes each element's usual type from the element register.

Whatever is still at fault afterwards stays in quarantine with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkkpi.feeds import FEEDS, Feed
from linkkpi.operators.facts import DROPPED, FACT, classify, facts
from linkkpi.operators.network import element_name
from linkkpi.plans.load import LINE_LINEAGE
from linkkpi.plans.refresh import load_and_refresh
from linkkpi.session import saved
from linkkpi.sinks.store import FILE_REJECT_SCHEMA, LINE_REJECT_SCHEMA, Store
from linkkpi.sources.inbox import data_lines, readings_from_lines, with_status

NO_TYPE = "no_type"

# A quoted field, in which "" stands for a quote, or a plain one that doesn't begin with a quote.
_FIELD = r'"(?:[^"]|"")*+"|(?!")[^,]*+'


def mended_header(header: Column, feed: Feed) -> Column:
    """``header`` with each column of ``feed`` that it lacks in place of the first name equal but for case."""
    lower = F.transform(header, F.lower)

    def name(found: Column, i: Column) -> Column:
        fits = [
            F.when(~F.array_contains(header, c) & (F.array_position(lower, c.lower()) == i + 1), F.lit(c))
            for c in feed.reading_columns
        ]
        return F.coalesce(*fits, found)

    return F.transform(header, name)


def quoted_fields(line: Column) -> Column:
    """The fields of a line that may quote some, or null where a quote isn't closed or text follows it."""
    whole = F.regexp_like(line, F.lit(rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"))
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))

    def plain(field: Column) -> Column:
        inner = F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)

    return F.when(whole, F.transform(found, plain))


def mended_lines(deliveries: DataFrame, register: DataFrame, feed: Feed) -> DataFrame:
    """The lines of ``feed`` that a load rejects for their file or their number of fields, mended and classified."""
    files = with_status(deliveries).where((F.col("feed") == feed.name) & F.col("status").isin("rejected", "loaded"))
    lines = data_lines(files, "status").where("status = 'rejected' OR size(fields) != size(header)")
    header = mended_header(F.col("header"), feed)
    needed = F.array(*[F.lit(c) for c in feed.required if c != "NeType"])
    fields = F.when(F.size("fields") == F.size("header"), F.col("fields")).otherwise(
        F.coalesce(quoted_fields(F.col("line")), F.col("fields"))
    )
    mended = lines.withColumn("fields", fields).withColumn("header", header).where(F.size(F.array_except(needed, "header")) == 0)
    types = register.groupBy(element_name("NeAlias").alias("name")).agg(F.max("NeType").alias("usual_type"))
    readings = (
        readings_from_lines(mended, feed, "status")
        .withColumn("name", element_name("NeAlias"))
        .join(types, "name", "left")
        .withColumn("NeType", F.coalesce("NeType", "usual_type"))
    )
    reason = F.coalesce("_line_reason", F.when(F.col("NeType").isNull(), F.lit(NO_TYPE)))
    return classify(readings, feed, nulls_are_short_rows=False, first_reason=reason)


def _leave(store: Store, table: str, schema: str, gone: DataFrame, keys: list[str], load_id: str) -> None:
    """Take the rows with the keys ``gone`` out of a quarantine table, but for those of load ``load_id``."""
    parts = [p for p in store.parts(table) if load_id not in p.loads]
    if parts:
        store.swap(parts, store.rewrite(store.rows(parts, schema).join(gone, keys, "left_anti"), parts, by_day=False))


def recover(deliveries: DataFrame, register: DataFrame, store: Store, load_id: str) -> None:
    """Load what can be mended of rejected deliveries and lines as load ``load_id``, and refresh the KPIs.

    ``register`` is that of ``element_register``.  Mended lines and files leave the
    quarantine; lines of mended files that stay rejected enter it.  Running it again
    replaces the same load, so no fact is added twice.
    """

    def load() -> None:
        good, rejected = [], []
        for feed in FEEDS:
            lines = saved(mended_lines(deliveries, register, feed).drop("header", "fields"), "mended")
            store.write_facts(facts(lines, feed, LINE_LINEAGE), feed, load_id)
            good.append(lines.where(F.col("outcome").isin(FACT, DROPPED)).select(*LINE_LINEAGE, "status"))
            # lines of accepted files are in quarantine already, under their first reason
            left = lines.where(~F.col("outcome").isin(FACT, DROPPED) & (F.col("status") == "rejected"))
            rejected.append(left.select(*LINE_LINEAGE, F.lit(feed.name).alias("feed"), F.col("outcome").alias("reason"), "line"))
        mended = good[0].union(good[1])
        store.write_line_rejects(rejected[0].union(rejected[1]), load_id)
        _leave(store, "line_rejects", LINE_REJECT_SCHEMA, mended, list(LINE_LINEAGE), load_id)
        files = mended.where("status = 'rejected'").select("file_id").distinct()
        _leave(store, "file_rejects", FILE_REJECT_SCHEMA, files, ["file_id"], load_id)

    load_and_refresh(store, load_id, load)
