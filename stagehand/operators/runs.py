"""Run requests and the step execution log.

A run request asks for a job to run for a run date, optionally with backfill.
Requests arrive as raw text and are resubmitted; the execution log has one row
per step attempt, arriving late, out of order and sometimes repeated.  These
operators turn both into clean, deterministic answers with joins and
aggregations keyed by run and step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.functions.dates import (
    DEFAULT_DAY_FORMAT,
    DEFAULT_MONTH_FORMAT,
    parse_run_date,
    previous_period,
    reporting_period,
    shift_days,
    shift_months,
    strftime,
    yyyymm,
)
from stagehand.functions.names import clean_name
from stagehand.functions.variables import bind_variables, render, unknown_variable
from stagehand.operators.catalog import resolve_shards, shards
from stagehand.operators.steps import current_steps

KEPT_REQUEST_COLUMNS = ["run_id", "job_name", "exec_date", "backfill", "requested_at"]


def succeeded(status: Column) -> Column:
    """True for a SUCCEEDED status in any case or padding."""
    return F.coalesce(F.upper(F.trim(status)) == "SUCCEEDED", F.lit(False))


def split_run_requests(requests: DataFrame, steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate run requests and keep one per (job, run date, backfill flag).

    Returns ``(kept, quarantined)``.  A request is valid when its date, trimmed
    of white space, is a real ``YYYY-MM-DD`` date and its job is defined.
    Among valid duplicates the earliest request wins, then the smallest id.
    """
    jobs = steps.select("job_name").distinct().withColumn("_known", F.lit(True))
    parsed = (
        requests.withColumn("_date", parse_run_date(F.col("exec_date")))
        .join(jobs, "job_name", "left")
    )
    valid = F.col("_date").isNotNull() & F.col("_known").isNotNull()
    quarantined = parsed.where(~valid).select(
        *requests.columns,
        F.when(F.col("_date").isNull(), F.lit("bad_date")).otherwise(F.lit("unknown_job")).alias("reason"),
    )
    first = Window.partitionBy("job_name", "exec_date", "backfill").orderBy("requested_at", "run_id")
    kept = (
        parsed.where(valid)
        .select(
            "run_id",
            "job_name",
            F.col("_date").alias("exec_date"),
            F.coalesce(F.col("backfill"), F.lit(False)).alias("backfill"),
            "requested_at",
        )
        .withColumn("_n", F.row_number().over(first))
        .where(F.col("_n") == 1)
        .drop("_n")
    )
    return kept, quarantined


def kept_run_requests(requests: DataFrame, steps: DataFrame) -> DataFrame:
    """The requests :func:`split_run_requests` keeps."""
    return split_run_requests(requests, steps)[0]


def run_date_variables(kept: DataFrame) -> DataFrame:
    """Standard date values of each run and its reporting period."""
    d = F.col("exec_date")
    return kept.select(
        "run_id",
        "exec_date",
        strftime(d, DEFAULT_DAY_FORMAT).alias("day_text"),
        strftime(shift_months(d, -1), DEFAULT_MONTH_FORMAT).alias("prev_month"),
        strftime(shift_days(d, -1), DEFAULT_DAY_FORMAT).alias("prev_day"),
        reporting_period(d).alias("period"),
    )


def two_clock_mismatch_runs(kept: DataFrame) -> DataFrame:
    """Runs whose reporting period differs from the month their date variables see."""
    d = F.col("exec_date")
    return kept.select(
        "run_id", "exec_date", reporting_period(d).alias("period"), yyyymm(d).alias("variable_month")
    ).where(F.col("period") != F.col("variable_month"))


def run_steps(kept: DataFrame, steps: DataFrame) -> DataFrame:
    """Every kept run paired with the current steps of its job."""
    return kept.join(current_steps(steps), "job_name")


def render_step_sql(kept: DataFrame, steps: DataFrame) -> DataFrame:
    """Each run's step SQL and table names with run-date variables filled in.

    An unknown placeholder makes the whole step unrenderable: its three texts
    are null and ``error`` names the variable.
    """
    d = F.col("exec_date")
    pairs = run_steps(kept, steps).withColumn("_src", bind_variables(d, F.col("src_vars"))).withColumn(
        "_dst", bind_variables(d, F.col("dst_vars"))
    )
    unknown = F.coalesce(
        unknown_variable(F.col("src_sql"), F.col("_src")),
        unknown_variable(F.col("src_table"), F.col("_src")),
        unknown_variable(F.col("dst_table"), F.col("_dst")),
    )
    ok = unknown.isNull()
    return pairs.select(
        "run_id",
        "step_id",
        F.when(ok, render(F.col("src_sql"), F.col("_src"))).alias("src_sql"),
        F.when(ok, render(F.col("src_table"), F.col("_src"))).alias("src_table"),
        F.when(ok, render(F.col("dst_table"), F.col("_dst"))).alias("dst_table"),
        F.when(~ok, F.concat(F.lit("unknown_variable:"), unknown)).alias("error"),
    )


def resolve_step_sources(kept: DataFrame, steps: DataFrame, listing: DataFrame) -> DataFrame:
    """The tables each monthly step of each kept run will read, or why it cannot run.

    The period is the run date's reporting month; backfill adds the previous
    month's shard when it is listed.  A step that cannot resolve its period
    reads nothing and reports the error instead.
    """
    monthly = run_steps(kept, steps).where(F.upper(F.trim("src_type")) == "M")
    table = clean_name("src_table")
    dot = F.instr(table, ".")
    requests = monthly.select(
        "run_id",
        "step_id",
        "backfill",
        F.when(dot > 0, F.substr(table, F.lit(1), dot - 1)).alias("db"),
        F.when(dot > 0, F.substr(table, dot + 1)).otherwise(table).alias("family"),
        reporting_period(F.col("exec_date")).alias("yyyymm"),
    )
    primary = resolve_shards(requests, listing)
    main = primary.select(
        "run_id", "step_id", "yyyymm", F.col("table_name").alias("table_read"), "error"
    )
    listed = shards(listing).select("db", "family", F.col("yyyymm").alias("_prev"), F.col("shard").alias("table_read"))
    backfill = (
        primary.where(F.col("backfill") & F.col("error").isNull())
        .withColumn("_prev", previous_period(F.col("yyyymm")))
        .join(listed, ["db", "family", "_prev"])
        .select("run_id", "step_id", F.col("_prev").alias("yyyymm"), "table_read", F.lit(None).cast("string").alias("error"))
    )
    return main.unionByName(backfill)


def _distinct_log(log: DataFrame) -> DataFrame:
    """The log with exact repeats removed (rows equal in ``log_id`` are copies)."""
    return log.dropDuplicates(["log_id"])


def latest_attempts(log: DataFrame) -> DataFrame:
    """Log rows of each run's latest (greatest-numbered) attempt."""
    last = log.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return log.join(last, ["run_id", "attempt"])


def run_status_latest(log: DataFrame) -> DataFrame:
    """Current status of every (run, step): greatest attempt, then latest start, then log id."""
    latest = F.max(
        F.struct("attempt", "started_at", "log_id", "status", "ended_at", "rows_written")
    ).alias("_l")
    return log.groupBy("run_id", "step_id").agg(latest).select(
        "run_id",
        "step_id",
        F.col("_l.attempt").alias("attempt"),
        F.coalesce(F.upper(F.trim(F.col("_l.status"))), F.lit("UNKNOWN")).alias("status"),
        F.col("_l.started_at").alias("started_at"),
        F.col("_l.ended_at").alias("ended_at"),
        F.col("_l.rows_written").alias("rows_written"),
    )


def job_success_rate(kept: DataFrame, log: DataFrame, steps: DataFrame) -> DataFrame:
    """Per job and month of run date: executed runs, and how many finished every step."""
    attempts = latest_attempts(log)
    executed = kept.join(log.select("run_id").distinct(), "run_id", "left_semi")
    done = attempts.where(succeeded(F.col("status"))).select("run_id", "step_id").distinct().withColumn("_done", F.lit(1))
    need = executed.select("run_id", "job_name").join(current_steps(steps).select("job_name", "step_id"), "job_name")
    per_run = (
        need.join(done, ["run_id", "step_id"], "left")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("_need"), F.count("_done").alias("_have"))
    )
    runs = executed.join(per_run, "run_id", "left").withColumn(
        "_ok", F.coalesce(F.col("_have") == F.col("_need"), F.lit(True))
    )
    return (
        runs.groupBy("job_name", yyyymm(F.col("exec_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("n_runs"), F.count_if("_ok").alias("n_succeeded"))
        .withColumn("success_rate", F.col("n_succeeded") / F.col("n_runs"))
    )


def unexecuted_runs(kept: DataFrame, log: DataFrame) -> DataFrame:
    """Kept runs that never produced a log row."""
    return kept.join(log.select("run_id"), "run_id", "left_anti").select(*KEPT_REQUEST_COLUMNS)


def resume_failed_run(log: DataFrame, steps: DataFrame, requests: DataFrame) -> DataFrame:
    """Steps to run again for every run whose latest attempt did not finish.

    The resume point is the smallest ``step_no`` of a current step that the
    latest attempt did not complete; that step and every later one rerun.
    """
    jobs = requests.select("run_id", "job_name").dropDuplicates(["run_id"])
    runs = log.select("run_id").distinct().join(jobs, "run_id")
    done = (
        latest_attempts(log).where(succeeded(F.col("status"))).select("run_id", "step_id").distinct().withColumn("_done", F.lit(True))
    )
    todo = (
        runs.join(current_steps(steps).select("job_name", "step_id", "step_no"), "job_name")
        .join(done, ["run_id", "step_id"], "left")
    )
    per_run = Window.partitionBy("run_id")
    resume = F.min(F.when(F.col("_done").isNull(), F.col("step_no"))).over(per_run)
    return (
        todo.withColumn("resume_from", resume)
        .where(F.col("resume_from").isNotNull() & (F.col("step_no") >= F.col("resume_from")))
        .select("run_id", "step_id", "step_no", F.col("resume_from").cast("int"))
    )


def failure_reasons(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Failed attempts grouped by error kind (text before the first colon) and source engine."""
    failed = _distinct_log(log).where(F.upper(F.trim("status")) == "FAILED")
    colon = F.instr("message", ":")
    kind = F.when(colon > 0, F.trim(F.substr(F.col("message"), F.lit(1), colon - 1))).otherwise(F.lit("unknown"))
    engines = current_steps(steps).select("step_id", clean_name("src_engine").alias("engine"))
    return (
        failed.join(engines, "step_id", "left")
        .groupBy("engine", F.coalesce(kind, F.lit("unknown")).alias("error_kind"))
        .agg(
            F.count(F.lit(1)).alias("n_failures"),
            F.count_distinct("run_id").alias("n_runs"),
            F.max("started_at").alias("last_at"),
        )
    )


def step_throughput_by_engine(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Rows per second of successful transfers per engine pair and month."""
    ok = _distinct_log(log).where(
        succeeded(F.col("status")) & F.col("rows_written").isNotNull() & F.col("write_secs").isNotNull()
    )
    engines = current_steps(steps).select(
        "step_id",
        clean_name("src_engine").alias("src_engine"),
        F.coalesce(clean_name("dst_engine"), F.lit("none")).alias("dst_engine"),
    )
    return (
        ok.join(engines, "step_id")
        .groupBy("src_engine", "dst_engine", yyyymm(F.col("started_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_steps"),
            F.sum("rows_written").alias("rows"),
            F.sum("read_secs").alias("read_secs"),
            F.sum("write_secs").alias("write_secs"),
        )
        .withColumn("rows_per_sec", F.when(F.col("write_secs") != 0, F.col("rows") / F.col("write_secs")))
    )


def run_duration_by_job(log: DataFrame) -> DataFrame:
    """Wall time of each run's latest attempt and whether every step in it succeeded."""
    attempt = latest_attempts(_distinct_log(log))
    out = attempt.groupBy("run_id", "attempt").agg(
        F.min("started_at").alias("started_at"),
        F.when(F.count_if(F.col("ended_at").isNull()) == 0, F.max("ended_at")).alias("ended_at"),
        F.count_distinct("step_id").alias("n_steps"),
        F.bool_and(succeeded(F.col("status"))).alias("finished"),
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(1e6)
    return out.select("run_id", "attempt", "started_at", "ended_at", seconds.cast("double").alias("seconds"), "n_steps", "finished")


def step_duration_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile duration of each step's successful runs."""
    ok = _distinct_log(log).where(
        succeeded(F.col("status")) & F.col("read_secs").isNotNull() & F.col("write_secs").isNotNull()
    )
    duration = F.col("read_secs") + F.col("write_secs")
    return ok.groupBy("step_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(duration, [0.5, 0.95], accuracy).alias("_q"),
    ).select("step_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def backfill_candidates(steps: DataFrame, log: DataFrame, listing: DataFrame) -> DataFrame:
    """Shards listed after a monthly step's last successful run: months needing a backfill."""
    table = clean_name("src_table")
    dot = F.instr(table, ".")
    monthly = current_steps(steps).where(F.upper(F.trim("src_type")) == "M").select(
        "step_id",
        F.when(dot > 0, F.substr(table, F.lit(1), dot - 1)).alias("db"),
        F.when(dot > 0, F.substr(table, dot + 1)).otherwise(table).alias("family"),
    )
    last_success = (
        log.where(succeeded(F.col("status")))
        .groupBy("step_id")
        .agg(F.max("ended_at").alias("last_success"))
        .where(F.col("last_success").isNotNull())
    )
    candidates = shards(listing).select("db", "family", "shard", "yyyymm", "created_at")
    return (
        monthly.join(last_success, "step_id")
        .join(candidates, ["db", "family"])
        .where(F.col("created_at") > F.col("last_success"))
        .select("step_id", "shard", "yyyymm", "created_at", "last_success")
    )


def run_backlog_by_job(kept: DataFrame, log: DataFrame, steps: DataFrame) -> DataFrame:
    """Per job: kept runs, how many finished, are unfinished or never ran, and the oldest outstanding date.

    A run is finished when its latest attempt has a SUCCEEDED row for every
    current step of its job; an executed run that is not finished is
    unfinished.
    """
    attempts = latest_attempts(log)
    done = attempts.where(succeeded(F.col("status"))).select("run_id", "step_id").distinct().withColumn("_done", F.lit(1))
    executed = log.select("run_id").distinct().withColumn("_ran", F.lit(True))
    need = kept.select("run_id", "job_name").join(current_steps(steps).select("job_name", "step_id"), "job_name")
    per_run = (
        need.join(done, ["run_id", "step_id"], "left")
        .groupBy("run_id")
        .agg((F.count(F.lit(1)) == F.count("_done")).alias("_all_done"))
    )
    runs = (
        kept.join(executed, "run_id", "left")
        .join(per_run, "run_id", "left")
        .select(
            "job_name",
            "exec_date",
            F.coalesce("_ran", F.lit(False)).alias("ran"),
            (F.coalesce("_ran", F.lit(False)) & F.coalesce("_all_done", F.lit(True))).alias("finished"),
        )
    )
    return runs.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.count_if("finished").alias("n_finished"),
        F.count_if(F.col("ran") & ~F.col("finished")).alias("n_unfinished"),
        F.count_if(~F.col("ran")).alias("n_never_ran"),
        F.min(F.when(~F.col("finished"), F.col("exec_date"))).alias("oldest_outstanding"),
    )
