"""Publishing all results of a job at once, after its last step."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from stagehand.plans.transfer import Step, StepResult, rename_table, run_steps
from stagehand.sources.engines import Engine

#: View property that says which copy of the tables a view shows.
COPY = "stagehand.copy"


def shown_copy(spark: SparkSession, view: str) -> int | None:
    """The number of the copy that ``view`` shows, if there is such a view."""
    if not spark.catalog.tableExists(view):
        return None
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}
    return int(found[COPY]) if COPY in found else None


def run_and_publish(spark: SparkSession, steps: list[Step], engines: dict[str, Engine], view: str, view_sql: str, copies: int = 2) -> list[StepResult]:
    """Run the steps on a copy of their warehouse tables, and show it through ``view`` if all succeed.

    Steps and ``view_sql`` name the tables plainly; each run writes them anew under names
    that end in the number of a copy, in turn.  The view is replaced in one catalog
    operation after the last step.  So readers see the results of one whole run at any time, and those of
    the run before while one is under way or after it failed.  A query that still reads
    when ``copies`` - 1 further runs have been published may lose its files; keep more copies if queries are slow.
    """
    if copies < 2:
        raise ValueError("publishing needs at least two copies of each table")
    shown = shown_copy(spark, view)
    copy = 0 if shown is None else (shown + 1) % copies
    tables = sorted({s.destination.table for s in steps if s.destination and s.destination.engine == "hive"})

    def renamed(sql: str) -> str:
        for table in tables:
            sql = rename_table(sql, table, f"{table}__{copy}")
        return sql

    begun: set[str] = set()
    moved = []
    for step in steps:
        src, dst = step.source, step.destination
        if src.engine == "hive":
            src = replace(src, sql=renamed(src.sql), table=f"{src.table}__{copy}" if src.table in tables else src.table)
        if dst and dst.table in tables and dst.engine == "hive":
            # The first write of a run replaces what an earlier run left in this copy.
            first = {} if dst.table in begun else {"mode": "overwrite", "drop_table": True}
            begun.add(dst.table)
            dst = replace(dst, table=f"{dst.table}__{copy}", **first)
        moved.append(replace(step, source=src, destination=dst))
    results = run_steps(moved, engines)
    if len(results) == len(steps) and all(r.status == "SUCCEEDED" for r in results):
        spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{COPY}' = '{copy}') AS {renamed(view_sql)}")
    return results
