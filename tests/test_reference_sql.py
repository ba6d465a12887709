"""Every query that has reference SQL gives the same rows in Spark and in DuckDB, over whole tables."""

from __future__ import annotations

import os

import pytest

from linkkpi.operators import network_sql
from linkkpi.operators import reference_sql as readings_sql
from linkkpi.plans import jobs
from linkkpi.plans import reference_sql as refresh_sql
from linkkpi.sources import reference_sql as inbox_sql
from tests import oracle


def _pairs():
    for module in (readings_sql, inbox_sql, refresh_sql, network_sql):
        for name in sorted(dir(module)):
            if name.endswith("_SQL") and name.isupper():
                query = name[: -len("_SQL")].lower()
                yield query, getattr(module, name)


PAIRS = dict(_pairs())
TABLE_SETS = ("sf0.001", "odd")


def test_every_reference_has_a_job():
    assert len(PAIRS) >= 40
    for query in PAIRS:
        assert hasattr(jobs, f"{query}_job"), query


@pytest.fixture(scope="module")
def connections(data_root):
    cons = {}
    for name in TABLE_SETS:
        path = f"{data_root}/{name}"
        if os.path.isdir(path):
            cons[name] = (path, oracle.duck_connection(path))
    return cons


@pytest.mark.parametrize("table_set", TABLE_SETS)
@pytest.mark.parametrize("query", sorted(PAIRS))
def test_matches_reference(spark, connections, table_set, query):
    if table_set not in connections:
        pytest.skip(f"no {table_set} tables")
    path, con = connections[table_set]
    result = getattr(jobs, f"{query}_job")(spark, path)
    assert oracle.diff(result, con, PAIRS[query]) == ""
