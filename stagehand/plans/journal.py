"""A durable record of which steps of a job run are done, so that a stopped run can go on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from stagehand.plans.transfer import Step
from stagehand.session import work_path
from stagehand.sources.engines import Engine

ENTRY = "step_id bigint, done boolean, rows bigint, at timestamp"


class UnclearStepError(RuntimeError):
    """An append was under way when the run stopped, and may have left rows behind."""


class RunJournal:
    """The steps of one run of a job, kept in the shared checkpoint folder.

    ``keys`` name the run, such as its job, run date and backfill flag.  Each step leaves
    an entry when it begins and one when it is done.  Nothing else is needed to go on,
    so another session or another driver can.
    """

    def __init__(self, spark: SparkSession, *keys: str):
        self.spark = spark
        self.path = work_path(spark, "journal", *keys)
        spark.createDataFrame([], ENTRY).write.mode("ignore").json(self.path)

    def entries(self) -> list:
        """One row per beginning and end of a step so far; a job has few steps."""
        return self.spark.read.schema(ENTRY).json(self.path).collect()

    def _add(self, step: Step, done: bool, rows: int | None) -> None:
        entry = self.spark.createDataFrame([(step.step_id, done, rows, dt.datetime.now())], ENTRY)
        entry.coalesce(1).write.mode("append").json(self.path)

    def begin(self, step: Step, engines: dict[str, Engine]) -> bool:
        """Note that a step begins; False if it is done already and must not run again.

        A step that was under way when the run stopped is run again.  If it appends, that
        is safe only while its target has as many rows as when it began; otherwise
        :class:`UnclearStepError` asks for a decision instead of losing or repeating rows.
        """
        own = [e for e in self.entries() if e["step_id"] == step.step_id]
        if any(e["done"] for e in own):
            return False
        dst = step.destination
        appends = dst is not None and dst.engine in engines and (dst.mode or "").strip().lower() == "append"
        rows = engines[dst.engine].row_count(dst.table) if appends else None
        if appends and own and min(own, key=lambda e: e["at"])["rows"] != rows:
            raise UnclearStepError(f"step {step.name} stopped while it appended to {dst.table}; check its rows, then call settle()")
        self._add(step, False, rows)
        return True

    def end(self, step: Step, rows: int | None) -> None:
        """Note that a step is done."""
        self._add(step, True, rows)

    settle = end
