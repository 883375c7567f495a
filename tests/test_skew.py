"""Reports on a ledger where one account holds a third of the rows and one entry is copied many times."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import diff, duckdb_rows
from test_reference_sql import query_function, reference_sql

LEDGER_REPORTS = [
    "family_month_totals", "live_shard_overlap", "entry_corrections", "exact_duplicate_rows", "account_skew_report",
    "top_accounts_by_month", "account_running_balance", "heavy_hitter_accounts", "upsert_ledger_entries",
    "family_month_over_month", "late_rows_by_shard",
]


@pytest.fixture(scope="module")
def skewed_dir(spark, sf001, tmp_path_factory):
    """A copy of the tables whose ledger is made skewed on purpose for this test."""
    out = str(tmp_path_factory.mktemp("skewed"))
    for name in ("catalog_listing", "catalog_columns", "job_steps", "run_requests", "step_log", "connections"):
        spark.read.parquet(os.path.join(sf001, f"{name}.parquet")).write.parquet(os.path.join(out, f"{name}.parquet"))
    rows = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    hot_account = rows.withColumn(
        "account_id", F.when(F.pmod(F.xxhash64("entry_id", "posted_at"), F.lit(3)) == 0, F.lit(4_100_000_000_001)).otherwise(F.col("account_id"))
    )
    one_row = rows.where(F.col("amount").isNotNull() & F.col("txn_day").isNotNull()).orderBy("entry_id").limit(1)
    copies = one_row.withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(20_000)))).drop("_k")
    hot_account.unionByName(copies).repartition(8).write.parquet(os.path.join(out, "ledger_rows.parquet"))
    return out


def test_hot_keys_are_really_hot(spark, skewed_dir):
    rows = spark.read.parquet(os.path.join(skewed_dir, "ledger_rows.parquet"))
    n = rows.count()
    top = rows.groupBy("account_id").count().orderBy(F.desc("count")).first()["count"]
    assert top >= n / 4
    assert rows.groupBy("entry_id").count().orderBy(F.desc("count")).first()["count"] >= 20_000


@pytest.mark.parametrize("name", LEDGER_REPORTS)
def test_reports_stay_exact_under_skew(spark, skewed_dir, name):
    df = query_function(name)(spark, skewed_dir)
    cols, ref = duckdb_rows(skewed_dir, reference_sql(name))
    problem = diff(df.collect(), df.columns, cols, ref)
    assert problem is None, problem
