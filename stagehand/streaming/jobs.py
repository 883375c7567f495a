"""Structured Streaming jobs over arriving ledger extracts and execution logs.

* :func:`start_month_totals` keeps per-family monthly counts and totals while
  extract files arrive.  No watermark is set: a row for an old month still
  updates that month, and nothing is dropped for lateness.
* :func:`start_latest_status` keeps the current status of every (run, step)
  while log rows arrive out of order and repeated.  The result is a maximum
  over an ordering key, so it does not depend on batch boundaries.
* :func:`start_late_row_alerts` appends one alert per row posted in a later
  month than its transaction day.

Stateful jobs run in ``update`` mode and write each micro-batch's changed
groups to a changelog folder named by batch id; a batch replayed after a
restart overwrites its own folder, so nothing is counted twice.  Readers
take the newest version of every group.  ``compact_*`` folds the changelog
into a write-once snapshot, after which readers skip the folded batches by
partition pruning.  The alert job uses Spark's file sink, whose commit log
makes its output exactly-once.  Progress lives in checkpoints under the
shared checkpoint folder.  For a large backlog, ``max_files_per_trigger``
bounds the size of each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagehand.functions.dates import yyyymm
from stagehand.operators.ledger import EXACT_TOTAL, months_late, with_family
from stagehand.plans.loads import LEDGER_SCHEMA
from stagehand.session import work_path


def _source(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None, file_pattern: str | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in folder ``path``.

    With ``file_pattern``, only those whose names match it, and the files of folders whose names do.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path.rstrip('/')}/{file_pattern}" if file_pattern else path)


def _changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _start(stream: DataFrame, name: str, checkpoint: str, sink: Callable, available_now: bool) -> StreamingQuery:
    writer = (
        stream.writeStream.outputMode("update")
        .queryName(name)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _snapshot_upto(spark: SparkSession, state_dir: str) -> int | None:
    """Batch id covered by the newest snapshot of a state folder, if any."""
    path = f"{state_dir}/snapshot"
    try:
        row = spark.read.parquet(path).agg(F.max("upto")).first()
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return None if row is None or row[0] is None else int(row[0])


def latest_from_changelog(
    spark: SparkSession, state_dir: str, keys: list[str], values: list[str], last: int | None = None
) -> DataFrame:
    """Newest version of every group: the newest snapshot plus the changelog batches after it.

    Batches already folded into the snapshot are skipped by partition pruning,
    so reading stays cheap however long the stream has run.  ``last`` stops
    at a given batch id.
    """
    upto = _snapshot_upto(spark, state_dir)
    log = spark.read.parquet(f"{state_dir}/changelog").select(*keys, *values, "batch_id")
    if last is not None:
        log = log.where(F.col("batch_id") <= last)
    if upto is not None:
        snap = (
            spark.read.parquet(f"{state_dir}/snapshot")
            .where(F.col("upto") == upto)
            .select(*keys, *values, F.col("upto").alias("batch_id"))
        )
        log = snap.unionByName(log.where(F.col("batch_id") > upto))
    newest = F.max_by(F.struct(*values), "batch_id").alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_changelog(spark: SparkSession, state_dir: str, keys: list[str], values: list[str]) -> int | None:
    """Fold the changelog into a new snapshot ``upto=<last batch>``; returns the batch id it covers.

    A snapshot is written once to a new folder and never changed afterwards,
    so readers and the running stream never see a half-written state.
    """
    done = _snapshot_upto(spark, state_dir)
    last = spark.read.parquet(f"{state_dir}/changelog").agg(F.max("batch_id")).first()[0]
    if last is None or (done is not None and done >= last):
        return done
    folded = latest_from_changelog(spark, state_dir, keys, values, last=int(last))
    folded.write.mode("errorifexists").parquet(f"{state_dir}/snapshot/upto={int(last)}")
    return int(last)


# -- per-family monthly totals -------------------------------------------------

TOTAL_KEYS = ["db_name", "family", "month"]
TOTAL_VALUES = ["n_rows", "total", "n_null_amount"]


def month_totals(rows: DataFrame) -> DataFrame:
    """Running counts and exact totals per (db, family, month of txn_day)."""
    return (
        with_family(rows)
        .withColumn("month", yyyymm(F.col("txn_day")))
        .groupBy(*TOTAL_KEYS)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.sum("amount").cast(EXACT_TOTAL).alias("total"),
            F.count_if(F.col("amount").isNull()).alias("n_null_amount"),
        )
    )


def start_month_totals(
    spark: SparkSession,
    source: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start the monthly-totals stream over extract files arriving at ``source``."""
    stream = month_totals(_source(spark, source, LEDGER_SCHEMA, max_files_per_trigger, file_pattern))
    return _start(stream, "ledger_month_totals", f"{state_dir}/checkpoint", _changelog_writer(f"{state_dir}/changelog"), available_now)


def read_month_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current monthly totals of every family, as the stream has computed them so far."""
    return latest_from_changelog(spark, state_dir, TOTAL_KEYS, TOTAL_VALUES)


def compact_month_totals(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the monthly-totals changelog into a new snapshot."""
    return compact_changelog(spark, state_dir, TOTAL_KEYS, TOTAL_VALUES)


# -- latest step status ----------------------------------------------------------

STEP_LOG_SCHEMA = (
    "log_id bigint, run_id bigint, step_id bigint, attempt int, status string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, rows_read bigint, rows_written bigint, read_secs double, write_secs double, message string"
)
STATUS_KEYS = ["run_id", "step_id"]
STATUS_VALUES = ["attempt", "status", "started_at", "ended_at", "rows_written"]


def latest_status(log: DataFrame) -> DataFrame:
    """Greatest (attempt, started_at, log_id) row per (run, step), kept as one struct."""
    latest = F.max(F.struct("attempt", "started_at", "log_id", "status", "ended_at", "rows_written")).alias("_l")
    return log.groupBy(*STATUS_KEYS).agg(latest).select(
        *STATUS_KEYS,
        F.col("_l.attempt").alias("attempt"),
        F.coalesce(F.upper(F.trim(F.col("_l.status"))), F.lit("UNKNOWN")).alias("status"),
        F.col("_l.started_at").alias("started_at"),
        F.col("_l.ended_at").alias("ended_at"),
        F.col("_l.rows_written").alias("rows_written"),
    )


def start_latest_status(
    spark: SparkSession,
    source: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start the latest-status stream over log files arriving at ``source``."""
    stream = latest_status(_source(spark, source, STEP_LOG_SCHEMA, max_files_per_trigger, file_pattern))
    return _start(stream, "step_latest_status", f"{state_dir}/checkpoint", _changelog_writer(f"{state_dir}/changelog"), available_now)


def read_latest_status(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current status of every run and step, as the stream has computed it so far."""
    return latest_from_changelog(spark, state_dir, STATUS_KEYS, STATUS_VALUES)


def compact_latest_status(spark: SparkSession, state_dir: str) -> int | None:
    """Fold the latest-status changelog into a new snapshot."""
    return compact_changelog(spark, state_dir, STATUS_KEYS, STATUS_VALUES)


# -- late row alerts --------------------------------------------------------------

def late_rows(rows: DataFrame) -> DataFrame:
    """Rows posted in a later month than their transaction day, with the months between."""
    late = months_late(F.col("txn_day"), F.col("posted_at"))
    return rows.where(F.col("txn_day").isNotNull() & (yyyymm(F.col("posted_at")) > yyyymm(F.col("txn_day")))).select(
        "entry_id", "db_name", "table_name", "txn_day", "posted_at", late.cast("int").alias("months_late")
    )


def start_late_row_alerts(
    spark: SparkSession,
    source: str,
    state_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    file_pattern: str | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Start appending late-row alerts to a Parquet sink under ``state_dir``.

    With ``table`` the sink is that catalog table, registered over the same
    folder, so alerts can be queried by name.  Spark's file-sink commit log
    keeps the output exactly-once across restarts either way.
    """
    stream = late_rows(_source(spark, source, LEDGER_SCHEMA, max_files_per_trigger, file_pattern))
    path = f"{state_dir}/alerts"
    writer = (
        stream.writeStream.outputMode("append")
        .queryName("late_row_alerts")
        .format("parquet")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    if table is None:
        return writer.option("path", path).start()
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stream.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet LOCATION '{path}'")
    return writer.toTable(table)


def read_late_row_alerts(spark: SparkSession, state_dir: str, table: str | None = None) -> DataFrame:
    """All alerts appended so far (from the sink table when one is named)."""
    return spark.table(table) if table else spark.read.parquet(f"{state_dir}/alerts")


def state_dir_for(spark: SparkSession, job: str, *source: str) -> str:
    """Stable state folder of a stream job over one source."""
    return work_path(spark, job, *source)
