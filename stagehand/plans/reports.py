"""Read-only reports over a data folder, one function per report.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``: the catalog listing and columns, the ledger
extract, job steps, run requests, the step log and connection profiles.  Each
returns a lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.dates import shift_days as _shift_days
from stagehand.functions.dates import shift_months as _shift_months
from stagehand.functions.dates import strftime
from stagehand.operators import catalog, coerce, columns, ledger, lineage, reconcile, runs, steps
from stagehand.operators.splits import balanced_ranges, range_split_counts
from stagehand.plans.examples import example_family
from stagehand.session import read_table

# Fixed bounds of the example ranged read (entry ids start near 5 * 10**15).
SPLIT_COLUMN = "entry_id"
SPLIT_LOWER = 5_000_000_000_000_000
SPLIT_UPPER = 5_000_000_300_000_000
SPLIT_PARTITIONS = 4


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# -- catalog -----------------------------------------------------------------------

def table_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each plain ``db.table`` name the job steps use is listed exactly once."""
    st = _t(spark, data_dir, "job_steps")
    names = st.select(F.col("src_table").alias("name")).unionByName(st.select(F.col("dst_table").alias("name")))
    wanted = names.where(F.col("name").isNotNull() & ~F.col("name").contains("$"))
    return catalog.table_exists(wanted, _t(spark, data_dir, "catalog_listing"))


def list_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly shard with its family and period, across all databases."""
    return catalog.list_shards(_t(spark, data_dir, "catalog_listing"))


def latest_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family: greatest shard name (lower case, unqualified), its digits and shard count."""
    return catalog.latest_shard(_t(spark, data_dir, "catalog_listing"))


def is_monthly_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proper monthly family has its live table listed once and at least two shards."""
    return catalog.is_monthly_family(_t(spark, data_dir, "catalog_listing"))


def resolve_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every family and month in ``[first, last]`` to the table that holds it, or an error."""
    return catalog.resolve_shard(_t(spark, data_dir, "catalog_listing"))


def catalog_family_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of every family: live table, shard count, first/last month, gaps, staleness."""
    return catalog.catalog_family_audit(_t(spark, data_dir, "catalog_listing"))


def shard_month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every month strictly inside a family's run of shards that has no shard."""
    return catalog.shard_month_gaps(_t(spark, data_dir, "catalog_listing"))


def shard_name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that look like monthly shards but cannot be read as one."""
    return catalog.shard_name_anomalies(_t(spark, data_dir, "catalog_listing"))


def duplicate_catalog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects listed more than once after trimming and case-folding, with their ids."""
    return catalog.duplicate_catalog_entries(_t(spark, data_dir, "catalog_listing"))


def shard_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards whose columns differ from their live table's (added, missing or reordered)."""
    return catalog.shard_schema_drift(_t(spark, data_dir, "catalog_listing"), _t(spark, data_dir, "catalog_columns"))


# -- dates -------------------------------------------------------------------------

def format_date(spark: SparkSession, data_dir: str, pattern: str = "%Y-%m-%d") -> DataFrame:
    """``txn_day`` of every ledger row written with a strftime-style pattern."""
    rows = _t(spark, data_dir, "ledger_rows")
    return rows.select("entry_id", "txn_day", strftime(F.col("txn_day"), pattern).alias("day_text"))


def shift_months(spark: SparkSession, data_dir: str, months: int = 0, pattern: str = "%Y-%m") -> DataFrame:
    """``txn_day`` plus ``months`` calendar months (clamped to month end), formatted."""
    rows = _t(spark, data_dir, "ledger_rows")
    return rows.select("entry_id", "txn_day", strftime(_shift_months(F.col("txn_day"), months), pattern).alias("shifted"))


def shift_days(spark: SparkSession, data_dir: str, days: int = 0, pattern: str = "%Y-%m-%d") -> DataFrame:
    """``txn_day`` plus ``days`` days, formatted."""
    rows = _t(spark, data_dir, "ledger_rows")
    return rows.select("entry_id", "txn_day", strftime(_shift_days(F.col("txn_day"), days), pattern).alias("shifted"))


# -- ledger --------------------------------------------------------------------------

def family_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (db, family, month of txn_day): rows, distinct entries, exact total, null amounts."""
    return ledger.family_month_totals(_t(spark, data_dir, "ledger_rows"))


def family_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each family month's total beside the previous calendar month's, with the change."""
    return ledger.family_month_over_month(_t(spark, data_dir, "ledger_rows"))


def late_rows_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shard: rows whose transaction month is before, after, or missing vs. the shard month."""
    return ledger.late_rows_by_shard(_t(spark, data_dir, "ledger_rows"))


def live_shard_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries held both by a live table and by one of its shards, with row counts in each."""
    return ledger.live_shard_overlap(_t(spark, data_dir, "ledger_rows"))


def entry_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries with two or more differing versions inside one table."""
    return ledger.entry_corrections(_t(spark, data_dir, "ledger_rows"))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source table: rows, distinct rows, and how many rows repeat another."""
    return ledger.exact_duplicate_rows(_t(spark, data_dir, "ledger_rows"))


def account_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family, and once over all rows, the account with the most rows and its share."""
    return ledger.account_skew_report(_t(spark, data_dir, "ledger_rows"))


def top_accounts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per transaction month, the ``k`` accounts moving the largest absolute amounts."""
    return ledger.top_accounts_by_month(_t(spark, data_dir, "ledger_rows"))


def account_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month: net movement and the running balance through that month."""
    return ledger.account_running_balance(_t(spark, data_dir, "ledger_rows"))


def approx_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per family and month: approximate distinct accounts (HyperLogLog++) and exact rows."""
    return ledger.approx_distinct_accounts(_t(spark, data_dir, "ledger_rows"))


def heavy_hitter_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts holding at least ``min_share`` of all rows, with exact row counts."""
    return ledger.heavy_hitter_accounts(_t(spark, data_dir, "ledger_rows"))


def decimal_precision_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose amount would change if stored as a double (rounded back to cents)."""
    return ledger.decimal_precision_loss(_t(spark, data_dir, "ledger_rows"))


def decimals_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every top-level decimal column to double, keeping names and order."""
    return coerce.decimals_to_double(_t(spark, data_dir, "ledger_rows"))


def dates_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast every top-level date column to ``yyyy-MM-dd`` text; timestamps stay."""
    return coerce.dates_to_string(_t(spark, data_dir, "ledger_rows"))


def jdbc_range_split_counts(
    spark: SparkSession,
    data_dir: str,
    table: tuple[str, str] | None = None,
    column: str = SPLIT_COLUMN,
    lower: int = SPLIT_LOWER,
    upper: int = SPLIT_UPPER,
    n: int = SPLIT_PARTITIONS,
) -> DataFrame:
    """Rows each task of a ranged parallel read of one ledger table would fetch."""
    db, name = table or example_family(spark, data_dir).split(".")
    rows = _t(spark, data_dir, "ledger_rows").where((F.col("db_name") == db) & (F.col("table_name") == name))
    return range_split_counts(rows, column, lower, upper, n)


# -- runs and steps ---------------------------------------------------------------------

def _kept(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.kept_run_requests(_t(spark, data_dir, "run_requests"), _t(spark, data_dir, "job_steps"))


def run_date_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standard date values of each run and its reporting period."""
    return runs.run_date_variables(_kept(spark, data_dir))


def two_clock_mismatch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs whose reporting period differs from the month their date variables see."""
    return runs.two_clock_mismatch_runs(_kept(spark, data_dir))


def render_step_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's step SQL and table names with run-date variables filled in."""
    return runs.render_step_sql(_kept(spark, data_dir), _t(spark, data_dir, "job_steps"))


def resolve_step_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables each monthly step of each kept run will read, or why it cannot run."""
    return runs.resolve_step_sources(
        _kept(spark, data_dir), _t(spark, data_dir, "job_steps"), _t(spark, data_dir, "catalog_listing")
    )


def effective_jdbc_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JDBC read and write options each current step side will use."""
    return steps.effective_jdbc_options(_t(spark, data_dir, "job_steps"), _t(spark, data_dir, "connections"))


def jdbc_connection_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connection address, driver and credential use of every current step side."""
    return steps.jdbc_connection_urls(_t(spark, data_dir, "job_steps"), _t(spark, data_dir, "connections"))


def backfill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards listed after a monthly step's last successful run: months needing a backfill."""
    return runs.backfill_candidates(
        _t(spark, data_dir, "job_steps"), _t(spark, data_dir, "step_log"), _t(spark, data_dir, "catalog_listing")
    )


def run_status_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every (run, step): greatest attempt, then latest start, then log id."""
    return runs.run_status_latest(_t(spark, data_dir, "step_log"))


def job_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and month of run date: executed runs, and how many finished every step."""
    return runs.job_success_rate(_kept(spark, data_dir), _t(spark, data_dir, "step_log"), _t(spark, data_dir, "job_steps"))


def step_dependency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dependency level of every current step; null on or downstream of a cycle."""
    return lineage.step_dependency_order(_t(spark, data_dir, "job_steps"))


def table_lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every written table, each table it derives from and the fewest steps between."""
    return lineage.table_lineage_closure(_t(spark, data_dir, "job_steps"))


def resume_failed_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps to run again for every run whose latest attempt did not finish."""
    return runs.resume_failed_run(
        _t(spark, data_dir, "step_log"), _t(spark, data_dir, "job_steps"), _t(spark, data_dir, "run_requests")
    )


def unexecuted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept runs that never produced a log row."""
    return runs.unexecuted_runs(_kept(spark, data_dir), _t(spark, data_dir, "step_log"))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed attempts grouped by error kind (text before the first colon) and source engine."""
    return runs.failure_reasons(_t(spark, data_dir, "step_log"), _t(spark, data_dir, "job_steps"))


def step_throughput_by_engine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per second of successful transfers per engine pair and month."""
    return runs.step_throughput_by_engine(_t(spark, data_dir, "step_log"), _t(spark, data_dir, "job_steps"))


def run_duration_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall time of each run's latest attempt and whether every step in it succeeded."""
    return runs.run_duration_by_job(_t(spark, data_dir, "step_log"))


def step_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile duration of each step's successful runs."""
    return runs.step_duration_percentiles(_t(spark, data_dir, "step_log"))


def step_duration_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted read and write seconds of each step, learned from past executions."""
    from stagehand.operators.forecast import step_duration_forecast as forecast

    return forecast(_t(spark, data_dir, "step_log"), _t(spark, data_dir, "job_steps"))


def catalog_extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables listed in the catalog against tables with rows in the ledger extract."""
    return catalog.catalog_extract_reconciliation(_t(spark, data_dir, "catalog_listing"), _t(spark, data_dir, "ledger_rows"))


def run_backlog_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job: finished, unfinished and never-run kept requests, and the oldest outstanding run date."""
    return runs.run_backlog_by_job(_kept(spark, data_dir), _t(spark, data_dir, "step_log"), _t(spark, data_dir, "job_steps"))


def family_distinct_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct accounts per family across all months, from mergeable month sketches."""
    return ledger.family_distinct_accounts(_t(spark, data_dir, "ledger_rows"))


def stale_live_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Families whose live table holds nothing newer than their latest shard."""
    return ledger.stale_live_tables(_t(spark, data_dir, "catalog_listing"), _t(spark, data_dir, "ledger_rows"))


def shard_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and totals of each monthly shard against what the loads wrote for it."""
    return reconcile.shard_row_reconciliation(_t(spark, data_dir, "ledger_rows"), _t(spark, data_dir, "loaded_rows"))


def loaded_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that a load lost, repeated or holds in another version than the source shard."""
    return reconcile.loaded_row_diff(_t(spark, data_dir, "ledger_rows"), _t(spark, data_dir, "loaded_rows"))


def text_width_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text columns with values longer than the column a database target would get."""
    return reconcile.text_width_overflow(*(_t(spark, data_dir, n) for n in ("ledger_rows", "connections", "column_types")))


def stale_downstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables out of date because a step that feeds them, directly or through others, failed last."""
    return lineage.stale_downstream_tables(_t(spark, data_dir, "job_steps"), _t(spark, data_dir, "step_log"))


def balanced_read_ranges(spark: SparkSession, data_dir: str, column: str = SPLIT_COLUMN, n: int = 3) -> DataFrame:
    """Ranges that split a parallel read of each source table into about equal parts."""
    return balanced_ranges(_t(spark, data_dir, "ledger_rows"), column, n)


def restated_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's ledger total when it was reported, and now, after late rows and corrections."""
    return ledger.restated_month_totals(_t(spark, data_dir, "ledger_rows"))


def shard_column_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the columns of each table of a monthly family fit into one table."""
    return columns.shard_column_plan(_t(spark, data_dir, "catalog_listing"), _t(spark, data_dir, "catalog_columns"))


def overwritten_step_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steps whose result is erased within their job before any step has read it."""
    return steps.overwritten_step_results(_t(spark, data_dir, "job_steps"))


def step_sql_table_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables that each run's step SQL reads, checked against the catalog listing."""
    return steps.step_sql_table_refs(render_step_sql(spark, data_dir), _t(spark, data_dir, "catalog_listing"))
