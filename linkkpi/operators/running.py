"""Running totals over any number of ordered rows, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkkpi.session import saved


def running_totals(rows: DataFrame, order: list[str], totals: dict[str, str], group: str | None = None) -> DataFrame:
    """``rows`` with the running total of each column in ``totals`` (new name: column), in the order given.

    A total takes in the row itself and all rows before it, of the same ``group``
    if one is named (nulls are a group).  Rows that are equal in ``order`` get
    their totals in any order, so give it enough columns to tell different rows
    apart.

    Totals are summed in two levels.  The rows are cut into ranges of the order,
    each small enough for a task; a range then adds what the ranges before it hold.
    That is one row for each range, as only the first group of a range can have
    begun earlier, so a group may be larger than any task.
    """
    keys = [group] if group else []
    ranged = saved(rows.repartitionByRange(*keys, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        ranged.groupBy("_range", *keys)
        .agg(*[F.sum(column).alias(f"_{name}") for name, column in totals.items()], F.count(F.lit(1)).alias("_rows"))
        .select(
            F.col("_range").alias("_in"),
            *[F.col(k).alias("_group") for k in keys],
            *[F.sum(f"_{name}").over(before).alias(f"_{name}") for name in totals],
            F.sum("_rows").over(before).alias("_rows"),
        )
        .where("_rows IS NOT NULL")
    )
    same = F.col("_range") == F.col("_in")
    if group:
        same = same & ranged[group].eqNullSafe(earlier["_group"])
    within = Window.partitionBy("_range", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    sums = [
        (F.coalesce(F.sum(column).over(within), F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))).alias(name)
        for name, column in totals.items()
    ]
    # at most one row for each range of the shuffle, so the broadcast doesn't grow with the rows
    return ranged.join(F.broadcast(earlier), same, "left").select(*rows.columns, *sums)
