"""Running totals against a plain loop, with groups that span several ranges."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from linkkpi.operators.running import running_totals


@pytest.mark.parametrize("group", ["g", None])
def test_equals_a_plain_loop(spark, group):
    rng = random.Random(4)
    # one group holds most rows, some rows have no group, and one size is missing
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), i, rng.randint(0, 9)) for i in range(3000)] + [("b", 9000, None)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, i int, size long").withColumn("one", F.lit(1))
    got = {r["i"]: (r["at"], r["n"]) for r in running_totals(df, ["i"], {"at": "size", "n": "one"}, group).collect()}
    want = {}
    key = (lambda r: r[0] or "") if group else (lambda r: "")
    for _, members in groupby(sorted(rows, key=lambda r: (key(r), r[1])), key):
        at = 0
        for n, (_, i, size) in enumerate(members, 1):
            at += size or 0
            want[i] = (at, n)
    assert got == want


def test_empty_and_repeated_rows(spark):
    df = spark.createDataFrame([(1, 5)] * 4, "i int, size long")
    assert sorted(r["at"] for r in running_totals(df, ["i"], {"at": "size"}).collect()) == [5, 10, 15, 20]
    assert running_totals(df.limit(0), ["i"], {"at": "size"}).count() == 0
