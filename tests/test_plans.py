"""Physical plans keep the properties that matter at scale: pushdown, pruning, early combining."""

from __future__ import annotations

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from stagehand.operators import ledger
from stagehand.plans import jobs, reports


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def blocks(text: str) -> list[tuple[int, str, str]]:
    """(id, operator, details) of every numbered node in a formatted plan."""
    out, current = [], None
    for line in text.splitlines():
        m = re.match(r"^\((\d+)\) (\w+)", line)
        if m:
            current = [int(m.group(1)), m.group(2), ""]
            out.append(current)
        elif current is not None:
            current[2] += line + "\n"
    return [tuple(b) for b in out]


def combines_before_exchange(text: str) -> bool:
    nodes = blocks(text)
    exchanges = [n for n, op, _ in nodes if op == "Exchange"]
    if not exchanges:
        return True
    first = min(exchanges)
    return any(n < first and "Aggregate" in op and "partial_" in body for n, op, body in nodes)


@pytest.fixture()
def rows(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))


def test_aggregates_combine_before_the_shuffle(rows):
    for df in (ledger.family_month_totals(rows), ledger.account_skew_report(rows), ledger.exact_duplicate_rows(rows),
               ledger.live_shard_overlap(rows), ledger.approx_distinct_accounts(rows)):
        assert combines_before_exchange(plan(df))


def test_top_rows_are_limited_before_the_shuffle(rows):
    text = plan(ledger.top_accounts_by_month(rows))
    assert text.count("WindowGroupLimit") >= 4
    assert "row_number(), 10, Partial" in text
    assert "row_number(), 1, Partial" in plan(ledger.latest_entries(rows))


READ_ONLY = [
    "table_exists", "list_shards", "latest_shard", "is_monthly_family", "resolve_shard", "catalog_family_audit",
    "shard_month_gaps", "shard_name_anomalies", "duplicate_catalog_entries", "shard_schema_drift",
    "family_month_totals", "late_rows_by_shard", "live_shard_overlap", "entry_corrections", "exact_duplicate_rows",
    "account_skew_report", "top_accounts_by_month", "account_running_balance", "family_month_over_month",
    "approx_distinct_accounts", "heavy_hitter_accounts", "decimal_precision_loss", "jdbc_range_split_counts",
    "run_date_variables", "two_clock_mismatch_runs", "render_step_sql", "resolve_step_sources",
    "effective_jdbc_options", "jdbc_connection_urls", "backfill_candidates", "run_status_latest", "job_success_rate",
    "resume_failed_run", "unexecuted_runs", "failure_reasons", "step_throughput_by_engine", "run_duration_by_job",
    "step_duration_percentiles", "catalog_extract_reconciliation", "run_backlog_by_job", "family_distinct_accounts",
    "stale_live_tables",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_pairwise_joins(spark, sf001, name):
    text = plan(getattr(reports, name)(spark, sf001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_preview_reads_only_a_few_rows(spark, sf001):
    text = plan(jobs.preview(spark, sf001))
    assert "CollectLimit" in text or "GlobalLimit" in text or "Limit" in text
    assert jobs.preview(spark, sf001).where(F.col("entry_id").isNotNull()).count() == 3


def test_heavy_hitters_count_only_candidates(rows):
    text = plan(ledger.heavy_hitter_accounts(rows))
    assert "In(account_id" in text


def test_duplicate_counting_shuffles_narrow_rows(rows):
    nodes = blocks(plan(ledger.exact_duplicate_rows(rows)))
    hashed = [body for _, op, body in nodes if op == "Exchange" and "_h" in body and "hashpartitioning(db_name" in body]
    assert hashed, "expected a shuffle keyed by table and row hash"
    for body in hashed:
        inputs = body.split("Input", 1)[1].split("\n", 1)[0]
        assert "memo" not in inputs and "detail" not in inputs


def test_entries_are_shuffled_once_and_sorted_only_after_that(rows):
    for df in (ledger.entry_history(rows), ledger.restated_month_totals(rows)):
        nodes = blocks(plan(df))
        exchanges = [n for n, op, body in nodes if op == "Exchange" and "entry_id" in body.partition("hashpartitioning(")[2].partition(")")[0]]
        assert len(exchanges) == 1
        assert min(n for n, op, _ in nodes if op == "Sort") > exchanges[0]


def test_restated_totals_sort_no_long_columns(rows):
    text = plan(ledger.restated_month_totals(rows))
    assert not any(c in text.partition("Sort")[2] for c in ("memo", "currency", "status", "detail", "tags"))


def test_more_rows_are_sorted_by_more_tasks(spark, rows):
    n, held = rows.count(), int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert ledger.sorting_tasks(rows) is None
    tasks = ledger.sorting_tasks(rows, n // (3 * held))
    assert tasks >= 3 * held
    assert f", {tasks}), REPARTITION_BY_NUM" in plan(ledger.entry_history(rows, tasks=tasks))
