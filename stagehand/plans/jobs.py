"""Transfer and load jobs over a data folder, one function per job.

Every function takes ``(spark, data_dir)``; ``data_dir`` holds the input
tables as ``<name>.parquet``.  The ledger extract stands for the source
databases: each of its ``(db_name, table_name)`` groups is one source table,
served by :class:`~stagehand.sources.extract.ExtractCatalog`.  Jobs write to
the session catalog under :data:`WAREHOUSE_DB`, with table names scoped to the
data folder so that runs over different inputs never mix, and return the
written result as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators import ledger, runs, steps
from stagehand.operators.catalog import shards
from stagehand.operators.reconcile import changed_months, month_fingerprints, shard_rows
from stagehand.plans import loads
from stagehand.plans.examples import RUN_DATE, SECOND_FAMILY, example_family, example_table
from stagehand.plans.journal import RunJournal
from stagehand.plans.publishing import run_and_publish
from stagehand.plans.transfer import Destination, Source, Step, read_chain, read_step, results_frame, run_job, run_steps
from stagehand.session import read_table
from stagehand.sinks.warehouse import write_table
from stagehand.sources.engines import ExtractEngine, WarehouseEngine, quoted_name
from stagehand.sources.extract import ExtractCatalog
from stagehand.functions.variables import bind_variables, render, unknown_variable
from stagehand.sources.jdbc import load_profiles
from stagehand.streaming import jobs as streams

WAREHOUSE_DB = "stagehand"

# Example parameters; tables that are not named are chosen by stagehand.plans.examples.
EXAMPLE_JOB = "job_orders_aaaa_daily"
HIVE_VERSION = "2.3.9"
PREVIEW_ROWS = 3
SIZED_WRITE_PARTITIONS = 4
REMOTE_ENGINE = "postgresql"
REMOTE_SQL = "select entry_id, account_id, amount, txn_day, status from {table} where status = 'BOOKED';"
STATUS_TOTALS_SQL = (
    "select status, count(*) as n_rows, cast(sum(amount) as decimal(38,2)) as total, '{name}' as source from $table group by status"
)

ACCOUNT_ROWS_SQL = "select account_id, amount from $table where account_id is not null"
# Each side is summed up by account first, so rows of one side never multiply those of the other.
ACCOUNT_JOIN_SQL = """
select account_id, coalesce(n_first, 0) as n_first, coalesce(n_second, 0) as n_second, total_first, total_second
from (select account_id, count(*) as n_first, cast(sum(amount) as decimal(38,2)) as total_first from first_family group by account_id)
full join (select account_id, count(*) as n_second, cast(sum(amount) as decimal(38,2)) as total_second from second_family group by account_id)
using (account_id)
"""

BOUND_SQL = """
select entry_id, account_id, amount, txn_day, status, cast(:status as string) as label
from identifier(:table) where txn_day >= :day and status <> :status
"""
MONTH_SUMS_SQL = """
select db_name, family, yyyymm, count(*) as n_rows, cast(sum(amount) as decimal(38,2)) as total
from ledger_shards where yyyymm <= :last group by db_name, family, yyyymm
"""
FAMILY_SUMS_SQL = """
select db_name, family, 'all' as yyyymm, sum(n_rows) as n_rows, cast(sum(total) as decimal(38,2)) as total
from {months} group by db_name, family
"""

GATHERED = ["entry_id", "db_name", "table_name", "account_id", "amount", "txn_day", "posted_at", "status"]
ENTRY_OUTPUT = ["entry_id", "account_id", "amount", "txn_day", "posted_at", "status", "currency", "memo", "detail", "tags"]


def scoped(name: str, data_dir: str) -> str:
    """Warehouse table ``name`` for one input folder."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:8]
    return f"{WAREHOUSE_DB}.{name}_{tag}"


def fill_variables(spark: SparkSession, text: str, run_date: str, variables: list[tuple[str, str, int | None, str | None]]) -> str:
    """``text`` with ``$NAME`` placeholders filled for one run date, as step texts are filled."""
    defs = spark.createDataFrame(
        [(dt.date.fromisoformat(run_date), text, variables)],
        "d date, t string, v array<struct<name:string,func:string,trace_num:int,fmt:string>>",
    )
    row = defs.select(render(F.col("t"), bind_variables(F.col("d"), F.col("v"))).alias("t"), unknown_variable(F.col("t"), bind_variables(F.col("d"), F.col("v"))).alias("u")).first()
    if row["u"] is not None:
        raise ValueError(f"unknown variable {row['u']} in {text!r}")
    return row["t"]


def extract_of(spark: SparkSession, data_dir: str) -> ExtractCatalog:
    """The source tables held in the folder's ledger extract."""
    return ExtractCatalog(spark, os.path.join(data_dir, "ledger_rows.parquet"))


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_listing")


# -- quarantines ---------------------------------------------------------------------

def dedupe_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept run requests; malformed ones are written to a quarantine table."""
    kept, bad = runs.split_run_requests(read_table(spark, data_dir, "run_requests"), read_table(spark, data_dir, "job_steps"))
    write_table(bad, scoped("run_requests_quarantine", data_dir), mode="overwrite")
    return kept


def validate_job_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step checks; invalid current steps are written to a quarantine table with reasons."""
    checked = steps.validate_steps(read_table(spark, data_dir, "job_steps"), read_table(spark, data_dir, "connections"))
    write_table(checked.where(~F.col("valid")), scoped("job_steps_quarantine", data_dir), mode="overwrite")
    return checked


# -- reads -----------------------------------------------------------------------------

def remote_query_read(spark: SparkSession, data_dir: str, engine: str = REMOTE_ENGINE, table: str | None = None) -> DataFrame:
    """A step's SQL run inside its database as a derived table.

    The JDBC read options come from the engine's connection profile (with
    credentials only when both are set); the query itself runs on the source
    table served from the extract, as the database would run it.
    """
    table = table or example_family(spark, data_dir)
    profile = load_profiles(read_table(spark, data_dir, "connections"))[engine]
    sql = REMOTE_SQL.format(table=table)
    db = table.partition(".")[0]
    return ExtractEngine(spark, extract_of(spark, data_dir), engine, profile).query(sql, db=db, tables=[table])


def preview(spark: SparkSession, data_dir: str, table: str | None = None, n: int = PREVIEW_ROWS) -> DataFrame:
    """A few rows of a source table for a quick look; which rows is not fixed."""
    table = table or example_family(spark, data_dir)
    return extract_of(spark, data_dir).read(table).select("entry_id", "account_id", "amount", "txn_day", "status").limit(n)


# -- loads --------------------------------------------------------------------------------

def monthly_family_load(
    spark: SparkSession,
    data_dir: str,
    family: str | None = None,
    run_date: str = RUN_DATE,
    backfill: bool = True,
    hive_version: str = HIVE_VERSION,
) -> DataFrame:
    """Load a family's reporting period (and last month) into a table partitioned by yyyymm."""
    family = family or example_family(spark, data_dir)
    target = scoped("monthly_family_load", data_dir)
    periods = loads.load_monthly_family(
        extract_of(spark, data_dir), _listing(spark, data_dir), family, run_date, target, backfill, hive_version
    )
    return spark.table(target).where(F.col("yyyymm").isin(periods)).select(*ENTRY_OUTPUT, "yyyymm")


def sized_write(spark: SparkSession, data_dir: str, family: str | None = None, n: int = SIZED_WRITE_PARTITIONS) -> DataFrame:
    """Every shard of a family written partitioned by month with at most ``n`` files per month."""
    family = family or example_family(spark, data_dir)
    db, _, name = family.partition(".")
    rows = extract_of(spark, data_dir).rows().where(
        (F.col("db_name") == db) & F.col("table_name").rlike(f"^{name}[0-9]{{6}}$")
    )
    data = rows.withColumn("yyyymm", F.substr(F.col("table_name"), F.length("table_name") - 5, F.lit(6))).select(
        "entry_id", "account_id", "amount", "txn_day", "posted_at", "status", "yyyymm"
    )
    target = scoped("sized_write", data_dir)
    write_table(data, target, mode="overwrite", drop_table=True, partition_by="yyyymm", num_partitions=n, keep_decimals=True)
    return spark.table(target)


def one_time_table_copy(spark: SparkSession, data_dir: str, table: str | None = None, hive_version: str = HIVE_VERSION) -> DataFrame:
    """A one-time source table copied whole over a warehouse Parquet table."""
    table = table or example_table(spark, data_dir)
    target = scoped("one_time_copy", data_dir)
    loads.copy_table(extract_of(spark, data_dir), table, target, hive_version=hive_version)
    return spark.table(target).select(*ENTRY_OUTPUT)


def bulk_monthly_load(
    spark: SparkSession, data_dir: str, run_date: str = RUN_DATE, backfill: bool = True, hive_version: str = HIVE_VERSION
) -> DataFrame:
    """Every family's reporting period loaded in one pass; failing families go to an error table."""
    loaded = loads.load_all_families(
        extract_of(spark, data_dir),
        _listing(spark, data_dir),
        run_date,
        scoped("bulk_monthly_load", data_dir),
        scoped("bulk_monthly_load_errors", data_dir),
        backfill,
        hive_version,
    )
    return loaded.select("db", "family", *ENTRY_OUTPUT, "yyyymm")


def staged_monthly_report(
    spark: SparkSession, data_dir: str, family: str | None = None, run_date: str = RUN_DATE, backfill: bool = True
) -> DataFrame:
    """Two steps: stage non-reversed rows by month, then append last month's count and total to a report.

    The report month is the run date minus one calendar month (the variable
    clock), not the reporting period.
    """
    family = family or example_family(spark, data_dir)
    staging = scoped("staged_rows", data_dir)
    report = scoped("monthly_report", data_dir)
    not_reversed = F.col("status").isNotNull() & (F.col("status") != "REVERSED")
    loads.load_monthly_family(
        extract_of(spark, data_dir), _listing(spark, data_dir), family, run_date, staging, backfill, row_filter=not_reversed, drop_table=True
    )
    d = dt.date.fromisoformat(run_date)
    month = (d.replace(day=1) - dt.timedelta(days=1)).strftime("%Y%m")
    summary = (
        spark.table(staging)
        .where(F.col("yyyymm") == month)
        .groupBy("yyyymm")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("amount").cast("double")).alias("total"))
    )
    write_table(summary, report, mode="append")
    return summary


def shard_copy_last_month(spark: SparkSession, data_dir: str, family: str | None = None, run_date: str = RUN_DATE) -> DataFrame:
    """Last month's shard, named through a run-date variable, copied over a database table.

    The read is ranged on ``entry_id`` (bounds 1 and 500, three tasks); the
    bounds only place cut points, so every row is read exactly once.
    """
    family = family or example_family(spark, data_dir)
    source = fill_variables(spark, f"{family}$YYYYMM", run_date, [("YYYYMM", "add_month", -1, "%Y%m")])
    db, _, name = source.partition(".")
    listed = shards(_listing(spark, data_dir)).where((F.col("db") == db) & (F.col("shard") == name))
    if listed.isEmpty():
        raise loads.ShardResolutionError(f"{source} is not listed in the catalog")
    engine = ExtractEngine(spark, extract_of(spark, data_dir), "teradata")
    ranged = {"partition_column": "entry_id", "lower_bound": 1, "upper_bound": 500, "num_partitions": 3}
    rows = engine.query(f"select entry_id, account_id, amount from {source}", db=db, tables=[source], options=ranged)
    target = scoped("shard_copy", data_dir)
    engine.write(rows, target, "overwrite", jdbc={"num_partitions": 1})
    return engine.table(target)


def upsert_ledger_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ledger extracts merged into an empty table keyed by entry_id, latest version kept."""
    target = scoped("ledger_entries", data_dir)
    loads.merge_latest_entries(read_table(spark, data_dir, "ledger_rows"), target, scoped("ledger_entries_merge", data_dir), start_empty=True)
    return spark.table(target).select(*ENTRY_OUTPUT[:-2])


def ledger_entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """A warehouse table with every version of each ledger entry and the time span it was valid."""
    target = scoped("ledger_entry_history", data_dir)
    rows = read_table(spark, data_dir, "ledger_rows")
    history = ledger.entry_history(rows, tasks=ledger.sorting_tasks(rows))
    write_table(history, target, mode="overwrite", drop_table=True, keep_decimals=True)
    return spark.table(target)


def incremental_entry_history(spark: SparkSession, data_dir: str, batches: int = 2) -> DataFrame:
    """The history of ledger entries, taken in a group of source tables at a time instead of rebuilt."""
    target, rows = scoped("entry_history_by_month", data_dir), read_table(spark, data_dir, "ledger_rows")
    for i in range(batches):
        batch = rows.where(F.pmod(F.xxhash64("db_name", "table_name"), F.lit(batches)) == i)
        loads.update_entry_history(batch, target, scoped("entry_history_merge", data_dir), start_empty=i == 0)
    return spark.table(target).drop("db_name", "table_name", "posted_month")


def changed_source_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which loaded months have changed at the source since, also where row count and total still agree."""
    table = scoped("month_fingerprints", data_dir)
    loads.record_fingerprints(read_table(spark, data_dir, "loaded_rows"), table, start_empty=True)
    now = month_fingerprints(shard_rows(read_table(spark, data_dir, "ledger_rows")))
    return changed_months(now, loads.loaded_fingerprints(spark, table))


def bound_parameter_query(
    spark: SparkSession, data_dir: str, table: str | None = None, day: str = "2021-01-01", status: str | None = 'it\'s $DAY; -- "x"'
) -> DataFrame:
    """Rows of a warehouse table from a day on, except those with a status; all three are parameters of the SQL.

    ``status`` may hold anything, such as quotes or SQL: it is only compared.
    """
    rows = read_table(spark, data_dir, "ledger_rows")
    if table is None:
        first = rows.agg(F.min(F.struct("db_name", "table_name")).alias("t")).first()["t"]
        table = ".".join(first or ("", ""))
    db, _, name = table.partition(".")
    view = quoted_name(table)
    rows.where((F.col("db_name") == db) & (F.col("table_name") == name)).createOrReplaceTempView(view)
    args = {"table": view, "day": dt.date.fromisoformat(day), "status": status}
    return WarehouseEngine(spark).query(BOUND_SQL, args=args)


def gather_databases(spark: SparkSession, data_dir: str, run: str, stop_after: int | None = None) -> DataFrame:
    """The ledger rows of all databases in one warehouse table, one appending step per database.

    ``run`` names this run of the job.  Called again for the same run, in any session, the
    job goes on with its first unfinished step; a finished one adds nothing.
    ``stop_after`` ends it after so many steps.
    """
    target, journal = scoped("gathered_rows", data_dir), RunJournal(spark, "gather_databases", os.path.abspath(data_dir), run)
    rows = read_table(spark, data_dir, "ledger_rows")
    if not journal.entries():
        write_table(rows.select(*GATHERED).limit(0), target, mode="overwrite", drop_table=True, keep_decimals=True)
    rows.createOrReplaceTempView("ledger_extract")
    names = [r[0] for r in rows.select("db_name").distinct().orderBy("db_name").collect()]  # one per source database
    sql = f"select {', '.join(GATHERED)} from ledger_extract where db_name = :db"
    steps = [
        Step(i, i, f"database {i}", Source("hive", "ledger_extract", sql, args={"db": db}), Destination("hive", target, "append", keep_decimals=True))
        for i, db in enumerate(names, 1)
    ]
    for result in run_steps(steps[:stop_after], {"hive": WarehouseEngine(spark)}, journal):
        if result.error:
            raise RuntimeError(f"step {result.name} failed: {result.error}")
    spark.catalog.refreshTable(target)  # another session may have written the last steps
    return spark.table(target)


def publish_family_totals(spark: SparkSession, data_dir: str, last_month: str = "999999", engine: WarehouseEngine | None = None) -> DataFrame:
    """Totals of each family by month, then over all months, shown through one view once both are done.

    Months after ``last_month`` are left out.  If a step fails, the view shows the results of the run before.
    """
    shard_rows(read_table(spark, data_dir, "ledger_rows")).createOrReplaceTempView("ledger_shards")
    months, families, view = (scoped(n, data_dir) for n in ("family_months", "family_sums", "family_totals"))
    steps = [
        Step(1, 1, "months", Source("hive", "ledger_shards", MONTH_SUMS_SQL, args={"last": last_month}), Destination("hive", months, keep_decimals=True)),
        Step(2, 2, "families", Source("hive", months, FAMILY_SUMS_SQL.format(months=months)), Destination("hive", families, keep_decimals=True)),
    ]
    both = f"select * from {months} union all select * from {families}"
    run_and_publish(spark, steps, {"hive": engine or WarehouseEngine(spark)}, view, both)
    return spark.table(view)


def monthly_step_query(
    spark: SparkSession, data_dir: str, family: str | None = None, run_date: str = RUN_DATE, backfill: bool = True
) -> DataFrame:
    """A step's own aggregate run on each table its monthly read resolves to, stamped with the period."""
    family = family or example_family(spark, data_dir)
    sql = STATUS_TOTALS_SQL.format(name=family.partition(".")[2])
    step = Step(0, 0, "status_totals", Source(REMOTE_ENGINE, family, sql, "M"))
    tables = loads.family_sources(spark, _listing(spark, data_dir), family, run_date, backfill)
    return read_step(step, {REMOTE_ENGINE: ExtractEngine(spark, extract_of(spark, data_dir), REMOTE_ENGINE)}, tables)


def cross_database_join(
    spark: SparkSession, data_dir: str, first: str | None = None, second: str | None = None, run_date: str = RUN_DATE
) -> DataFrame:
    """Rows and totals per account of two monthly families in different databases, for the reporting period."""
    first = first or example_family(spark, data_dir)
    second = second or example_family(spark, data_dir, SECOND_FAMILY, apart_from=first)
    engine = ExtractEngine(spark, extract_of(spark, data_dir), REMOTE_ENGINE)
    chain = []
    for i, (name, family) in enumerate((("first_family", first), ("second_family", second))):
        tables = loads.family_sources(spark, _listing(spark, data_dir), family, run_date)
        chain.append((Step(i, i, name, Source(REMOTE_ENGINE, family, ACCOUNT_ROWS_SQL, "M")), tables))
    chain.append((Step(2, 2, "joined_families", Source("hive", "", ACCOUNT_JOIN_SQL)), []))
    return read_chain(chain, {REMOTE_ENGINE: engine, "hive": WarehouseEngine(spark)})


def ingest_ledger_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw extract tidied and written by month; rows lacking amount or day quarantined."""
    target = scoped("ledger_ingested", data_dir)
    loads.ingest_extract(
        spark, os.path.join(data_dir, "ledger_rows.parquet"), target, scoped("ledger_quarantine", data_dir)
    )
    cols = ["entry_id", "db_name", "table_name", "account_id", "amount", "txn_day", "posted_at", "status", "currency", "memo", "detail", "tags", "yyyymm"]
    return spark.table(target).select(*cols)


def run_job_for_date(
    spark: SparkSession, data_dir: str, job_name: str = EXAMPLE_JOB, run_date: str = RUN_DATE, backfill: bool = True
) -> DataFrame:
    """Run every current step of a job in order for a run date; one result row per step run."""
    job_steps = read_table(spark, data_dir, "job_steps")
    request = spark.createDataFrame(
        [(0, job_name, dt.date.fromisoformat(run_date), backfill, dt.datetime.combine(dt.date.fromisoformat(run_date), dt.time()))],
        "run_id bigint, job_name string, exec_date date, backfill boolean, requested_at timestamp_ntz",
    )
    extract = extract_of(spark, data_dir)
    engines = {"hive": WarehouseEngine(spark)}
    for engine, profile in load_profiles(read_table(spark, data_dir, "connections")).items():
        if profile.url:
            engines.setdefault(engine, ExtractEngine(spark, extract, engine, profile))
    results = run_job(spark, request, job_steps, _listing(spark, data_dir), engines)
    return results_frame(spark, 0, results)


# -- streams ------------------------------------------------------------------------------

def _run_stream(start, spark: SparkSession, data_dir: str, table: str, job: str) -> str:
    """Run a stream over the ``<table>*.parquet`` files of ``data_dir`` until it has caught up."""
    pattern = f"{table}*.parquet"
    state = streams.state_dir_for(spark, job, os.path.abspath(data_dir), pattern)
    query = start(spark, data_dir, state, available_now=True, file_pattern=pattern)
    query.awaitTermination()
    return state


def stream_ledger_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly family totals kept up to date by a stream over arriving extract files."""
    state = _run_stream(streams.start_month_totals, spark, data_dir, "ledger_rows", "ledger_month_totals")
    streams.compact_month_totals(spark, state)
    return streams.read_month_totals(spark, state)


def stream_step_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest status per run and step maintained by a stream over arriving log files."""
    state = _run_stream(streams.start_latest_status, spark, data_dir, "step_log", "step_latest_status")
    streams.compact_latest_status(spark, state)
    return streams.read_latest_status(spark, state)


def stream_late_row_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for rows posted in a later month than their transaction day, appended by a stream to a table."""
    table = scoped("late_row_alerts", data_dir)
    pattern = "ledger_rows*.parquet"
    state = streams.state_dir_for(spark, "late_row_alerts", os.path.abspath(data_dir), pattern)
    streams.start_late_row_alerts(spark, data_dir, state, available_now=True, file_pattern=pattern, table=table).awaitTermination()
    return streams.read_late_row_alerts(spark, state, table)
