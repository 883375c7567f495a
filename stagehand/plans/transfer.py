"""Transfers: one query result moved from a source engine to a destination.

A :class:`Step` is a source (engine, table, SQL, table type, variables, read
options) and an optional destination (engine, table, save mode and write
options).  :func:`run_job` runs a job's steps in order for one run date: it
fills run-date variables, resolves monthly tables from the catalog listing,
runs each step's SQL on its source engine, stamps monthly rows with their
period and writes them to the destination.  Later steps may read tables
earlier steps wrote.  The first failing step stops the job; nothing is rolled
back.

Each step is one lazy Spark plan from reader to writer; the only values that
reach the driver are the rendered texts of the job's own steps, the resolved
table names and the written row counts.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable
from dataclasses import dataclass, field
from typing import TYPE_CHECKING, Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.sql_text import table_refs
from stagehand.operators.columns import family_columns, with_common_types
from stagehand.operators.runs import render_step_sql, resolve_step_sources
from stagehand.sinks.warehouse import SelfOverwriteError
from stagehand.sources.engines import Engine
from stagehand.sources.jdbc import replace_names

if TYPE_CHECKING:
    from stagehand.plans.journal import RunJournal


@dataclass(frozen=True)
class Source:
    """Where a step reads: ``table`` is ``db.table`` and names the database.

    ``args`` are the values of ``:name`` markers in warehouse SQL.
    """

    engine: str
    table: str
    sql: str
    table_type: str = "X"
    jdbc: dict[str, Any] = field(default_factory=dict)
    args: dict[str, Any] | None = None


@dataclass(frozen=True)
class Destination:
    """Where a step writes, and how."""

    engine: str
    table: str
    mode: str | None = "error"
    table_format: str | None = "parquet"
    partition_by: tuple[str, ...] = ()
    num_partitions: int | None = None
    drop_table: bool = False
    hive_version: str | None = None
    jdbc: dict[str, Any] = field(default_factory=dict)
    keep_decimals: bool = False


@dataclass(frozen=True)
class Step:
    step_id: int
    step_no: int
    name: str
    source: Source
    destination: Destination | None = None


@dataclass
class StepResult:
    step_id: int
    step_no: int
    name: str
    status: str
    tables_read: list[str]
    rows_written: int | None
    error: str | None = None
    preview: list[Any] = field(default_factory=list)
    started_at: dt.datetime | None = None
    ended_at: dt.datetime | None = None


#: Stands for ``$table`` while the run-date variables of a step are filled.
TABLE_MARK = "\ue000table\ue000"
SOURCE_TABLE = re.compile(rf"\$table\b|{TABLE_MARK}")


def _clean(text: str | None) -> str:
    return (text or "").strip().lower()


def step_from_row(row: Any, rendered: Any | None = None) -> Step:
    """A :class:`Step` from a step definition row, with rendered texts if given."""
    r = row.asDict(recursive=True)
    src_sql = rendered["src_sql"] if rendered is not None else r["src_sql"]
    src_table = rendered["src_table"] if rendered is not None else r["src_table"]
    dst_table = rendered["dst_table"] if rendered is not None else r["dst_table"]
    source = Source(
        engine=_clean(r["src_engine"]),
        table=_clean(src_table),
        sql=src_sql or "",
        table_type=(r.get("src_type") or "X").strip().upper(),
        jdbc={k: v for k, v in (r.get("src_jdbc") or {}).items() if v not in (None, "")},
    )
    destination = None
    if r.get("dst_engine"):
        destination = Destination(
            engine=_clean(r["dst_engine"]),
            table=_clean(dst_table),
            mode=r.get("dst_mode"),
            table_format=r.get("dst_format") or "parquet",
            partition_by=tuple(r.get("dst_partition_by") or ()),
            num_partitions=r.get("dst_num_partitions"),
            drop_table=bool(r.get("dst_drop_table")),
            hive_version=r.get("hive_version"),
            jdbc={k: v for k, v in (r.get("dst_jdbc") or {}).items() if v not in (None, "")},
        )
    return Step(step_id=r["step_id"], step_no=r["step_no"], name=r["step_name"], source=source, destination=destination)


def point_sql_at(sql: str, family: str, table: str) -> str:
    """Make a monthly step's SQL read ``table`` instead of its family's name.

    With ``$table`` in the SQL, that alone is replaced.  Otherwise the family name
    is: as a table, qualified or not, or before a column.  Longer names, literals and
    comments are left alone.
    """
    if SOURCE_TABLE.search(sql):
        return SOURCE_TABLE.sub(lambda _: table, sql)
    return rename_table(sql, family, table)


def rename_table(sql: str, family: str, table: str) -> str:
    """``sql`` with ``table`` in the place of ``family``, both ``db.name``, wherever that stands as a whole name."""
    db, _, name = family.partition(".")
    _, _, tname = table.partition(".")
    whole = rf"(?<![\w$.])(?P<db>{re.escape(db)}\.)?{re.escape(name)}(?![\w$])"
    return replace_names(sql, whole, lambda m: table if m["db"] else tname)


def read_step(
    step: Step, engines: dict[str, Engine], reads: list[tuple[str, str]] | None = None, columns: dict[str, str] | None = None
) -> DataFrame:
    """The step's source rows; monthly steps read each resolved table and stamp its period.

    The tables of a monthly step must give the same columns, unless ``columns`` has the
    common type of each (see :func:`stagehand.operators.columns.family_columns`): then a
    column that a table lacks is filled with nulls.
    """
    src = step.source
    if src.table_type not in ("M", "X"):
        raise ValueError(f"step {step.name}: unknown table type {src.table_type!r}; expected M or X")
    if src.engine not in engines:
        raise ValueError(f"step {step.name}: unknown engine {src.engine!r}")
    engine = engines[src.engine]
    db = src.table.partition(".")[0] or None
    if src.table_type != "M":
        sql = SOURCE_TABLE.sub(lambda _: src.table, src.sql)
        return engine.query(sql, db=db, tables=[src.table], options=src.jdbc, args=src.args)
    if not reads:
        raise RuntimeError(f"step {step.name}: no table resolved for its period")
    parts = []
    for table, period in reads:
        full = table if "." in table else f"{db}.{table}"
        sql = point_sql_at(src.sql, src.table, full)
        rows = engine.query(sql, db=db, tables=[full], options=src.jdbc, args=src.args)
        parts.append((rows if columns is None else with_common_types(rows, columns)).withColumn("yyyymm", F.lit(period)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=columns is not None)
    return out


def read_chain(steps: Iterable[tuple[Step, list[tuple[str, str]]]], engines: dict[str, Engine]) -> DataFrame:
    """The rows of the last step; each step can read the results of those before it by their names.

    Results are passed on as temporary views, so nothing is written between steps.
    The first step that fails ends the chain.
    """
    out = None
    for step, reads in steps:
        out = read_step(step, engines, reads)
        out.createOrReplaceTempView(step.name)
    if out is None:
        raise ValueError("a chain needs at least one step")
    return out


def tables_read(step: Step, reads: Iterable[str] = ()) -> set[str]:
    """Every name, in lower case, by which a step's SQL or its resolved monthly tables may mean a table to write to."""
    db = step.source.table.partition(".")[0]
    names = {step.source.table, *(t if "." in t else f"{db}.{t}" for t in reads)}
    for own, name in table_refs(SOURCE_TABLE.sub(lambda _: step.source.table, step.source.sql)):
        names.add(f"{own or db}.{name}")
        if own:  # a schema of the step's own database
            names.add(f"{db}.{own}.{name}")
    return {n.lower() for n in names}


def write_step(df: DataFrame, step: Step, engines: dict[str, Engine], reads: Iterable[str] = ()) -> int | None:
    """Write a step's rows to its destination and return how many were written.

    A table that the step reads, by its SQL or as one of the resolved tables in
    ``reads``, is never replaced: a database would empty it before it is read.
    """
    dst = step.destination
    if dst is None:
        return None
    if dst.engine not in engines:
        raise ValueError(f"step {step.name}: unknown engine {dst.engine!r}")
    replacing = dst.drop_table or (dst.mode or "").strip().lower() == "overwrite"
    if replacing and dst.engine == step.source.engine and dst.table.lower() in tables_read(step, reads):
        raise SelfOverwriteError(f"step {step.name} would overwrite {dst.table}, which it reads")
    obs = Observation(f"step_{step.step_id}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    written = engines[dst.engine].write(
        observed,
        dst.table,
        dst.mode,
        table_format=dst.table_format,
        partition_by=list(dst.partition_by) or None,
        num_partitions=dst.num_partitions,
        drop_table=dst.drop_table,
        hive_version=dst.hive_version,
        keep_decimals=dst.keep_decimals,
        jdbc=dst.jdbc,
    )
    # Without a write there is no count to wait for.
    return int(obs.get["rows"]) if written else 0


def run_step(
    step: Step, engines: dict[str, Engine], reads: list[tuple[str, str]], preview: int = 0, columns: dict[str, str] | None = None
) -> StepResult:
    """Read and write one step; an error becomes a FAILED result."""
    started = dt.datetime.now()
    tables = [t for t, _ in reads]
    result = StepResult(step.step_id, step.step_no, step.name, "FAILED", tables, None, started_at=started)
    try:
        df = read_step(step, engines, reads, columns)
        result.preview = df.limit(preview).collect() if preview > 0 else []
        result.rows_written = write_step(df, step, engines, tables)
        result.status, result.tables_read = "SUCCEEDED", tables or [step.source.table]
    except Exception as exc:
        result.error = f"{type(exc).__name__}: {exc}"
    result.ended_at = dt.datetime.now()
    return result


def run_steps(steps: Iterable[Step], engines: dict[str, Engine], journal: RunJournal | None = None) -> list[StepResult]:
    """Run steps in order until one fails; one result per step attempted.

    With a ``journal`` of the run, steps that it has as done are not run again, so a run
    that stopped goes on with its first unfinished step.
    """
    results: list[StepResult] = []
    for step in steps:
        if journal is not None and not journal.begin(step, engines):
            continue
        results.append(run_step(step, engines, []))
        if results[-1].status != "SUCCEEDED":
            break
        if journal is not None:
            journal.end(step, results[-1].rows_written)
    return results


def run_job(
    spark: SparkSession,
    request: DataFrame,
    steps: DataFrame,
    listing: DataFrame,
    engines: dict[str, Engine],
    preview: int = 0,
    journal: RunJournal | None = None,
    catalog_columns: DataFrame | None = None,
) -> list[StepResult]:
    """Run every current step of the requested job, in ``step_no`` order.

    ``request`` is one kept run request (``run_id, job_name, exec_date,
    backfill, requested_at``).  Returns one result per step attempted; the
    first failure ends the job.  With ``preview`` > 0 each result also keeps
    up to that many rows of the step's extract for a quick look; this reads
    the source once more and does not change what is written.  With a ``journal``
    the run goes on after the steps it has as done.  With ``catalog_columns``, the
    columns of each listed table, monthly tables with drifted columns are united.
    """
    marked = steps.withColumn("src_sql", F.regexp_replace("src_sql", r"\$table\b", TABLE_MARK))
    rendered = {r["step_id"]: r for r in render_step_sql(request, marked).collect()}
    sources: dict[int, list[tuple[str, str]]] = {}
    for r in resolve_step_sources(request, steps, listing).where(F.col("table_read").isNotNull()).collect():
        sources.setdefault(r["step_id"], []).append((r["table_read"], r["yyyymm"]))
    ids = list(rendered)
    defs = steps.where(F.col("step_id").isin(ids)).dropDuplicates(["step_id", "version"]).collect()
    current: dict[int, Any] = {}
    for d in defs:
        if d["step_id"] not in current or d["version"] > current[d["step_id"]]["version"]:
            current[d["step_id"]] = d
    results: list[StepResult] = []
    for sid in sorted(current, key=lambda s: (current[s]["step_no"], s)):
        row, text = current[sid], rendered[sid]
        if text["error"]:
            now = dt.datetime.now()
            results.append(StepResult(sid, row["step_no"], row["step_name"], "FAILED", [], None, text["error"], started_at=now, ended_at=now))
            break
        step, reads = step_from_row(row, text), sources.get(sid, [])
        if journal is not None and not journal.begin(step, engines):
            continue
        monthly = catalog_columns is not None and len(reads) > 1
        columns = family_columns(listing, catalog_columns, step.source.table) if monthly else None
        results.append(run_step(step, engines, reads, preview, columns))
        if results[-1].status != "SUCCEEDED":
            break
        if journal is not None:
            journal.end(step, results[-1].rows_written)
    return results


def results_frame(spark: SparkSession, run_id: int, results: list[StepResult]) -> DataFrame:
    """Step results as a DataFrame (one row per attempted step)."""
    rows = [
        (run_id, r.step_id, r.step_no, r.name, r.status, r.tables_read, r.rows_written, r.error)
        for r in results
    ]
    schema = (
        "run_id bigint, step_id bigint, step_no int, step_name string, status string, "
        "tables_read array<string>, rows_written bigint, error string"
    )
    return spark.createDataFrame(rows, schema)


STEP_LOG_SCHEMA = (
    "log_id bigint, run_id bigint, step_id bigint, attempt int, status string, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, rows_read bigint, rows_written bigint, read_secs double, write_secs double, message string"
)


def step_log_rows(spark: SparkSession, run_id: int, attempt: int, results: list[StepResult], first_log_id: int = 0) -> DataFrame:
    """Step results as execution-log rows, ready to append to the step log.

    Reads are lazy and run inside the write, so the whole step time is
    reported as write time.
    """
    rows = []
    for i, r in enumerate(results):
        secs = (r.ended_at - r.started_at).total_seconds() if r.started_at and r.ended_at else None
        ok = r.status == "SUCCEEDED"
        rows.append(
            (first_log_id + i, run_id, r.step_id, attempt, r.status, r.started_at, r.ended_at,
             r.rows_written if ok else None, r.rows_written, 0.0 if ok else None, secs if ok else None, r.error)
        )
    return spark.createDataFrame(rows, STEP_LOG_SCHEMA)


def request_for(kept: DataFrame, job_name: str, run_date: dt.date | str, backfill: bool) -> DataFrame:
    """The kept run request of a job for a run date and backfill flag."""
    return kept.where(
        (F.col("job_name") == job_name)
        & (F.col("exec_date") == F.lit(str(run_date)).cast("date"))
        & (F.col("backfill") == F.lit(bool(backfill)))
    )
