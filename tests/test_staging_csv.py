"""Staging CSVs longer than one file keep their lines in order, and are replaced whole."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkkpi.sinks.export import read_staging_csv, staging_lines, write_staging_csv
from linkkpi.sources.inbox import DELIVERY_SCHEMA
from tests import feeds_fixture as fx


def _lines(df):
    return sorted(map(tuple, df.collect()))


def test_long_csvs_are_cut_in_order(spark, work_dir):
    header, *rows = fx.RADIO_BODY.splitlines()
    long = (*fx.FIRST[0][:3], "\n".join([header, *rows * 300]))
    lines = staging_lines(spark.createDataFrame([long, fx.FIRST[1]], DELIVERY_SCHEMA))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_staging_csv(lines, work_dir, part_lines=100)
        files = spark.read.text(work_dir).select("csv_name", F.input_file_name().alias("f")).distinct().groupBy("csv_name").count()
        assert sorted(r["count"] > 1 for r in files.collect()) == [False, True]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert _lines(read_staging_csv(spark, work_dir)) == _lines(lines)
    again = staging_lines(spark.createDataFrame(fx.FIRST[:1], DELIVERY_SCHEMA))
    write_staging_csv(again, work_dir)
    assert _lines(read_staging_csv(spark, work_dir)) == _lines(again.union(lines.where("csv_name LIKE '%RFInput%'")))
