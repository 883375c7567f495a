"""Each report and job against its DuckDB reference SQL, on real tables and on odd rows."""

from __future__ import annotations

import glob
import os

import pytest

import stagehand.operators as operators
from compare import diff, duckdb_rows
from stagehand.plans import jobs, reports

SQL_DIR = os.path.join(os.path.dirname(operators.__file__), "sql")
NAMES = sorted(os.path.basename(p)[:-4] for p in glob.glob(os.path.join(SQL_DIR, "*.sql")))


def query_function(name: str):
    return getattr(reports, name, None) or getattr(jobs, name)


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def check(spark, data_dir: str, name: str) -> None:
    df = query_function(name)(spark, data_dir)
    rows = df.collect()
    cols, ref = duckdb_rows(data_dir, reference_sql(name))
    problem = diff(rows, df.columns, cols, ref)
    assert problem is None, f"{name} at {data_dir}: {problem}"


def test_every_reference_has_a_query():
    assert len(NAMES) >= 50
    for name in NAMES:
        assert callable(query_function(name)), name


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_tables(spark, sf001, name):
    check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_on_odd_rows(spark, odd_dir, name):
    check(spark, odd_dir, name)
