"""Jobs that stop, fail or run again: journals, published results, save modes and sessions that forget tables."""

from __future__ import annotations

import uuid

import pytest

from stagehand.plans.journal import RunJournal, UnclearStepError
from stagehand.plans.publishing import run_and_publish
from stagehand.plans.transfer import Destination, Source, Step, run_steps
from stagehand.sinks.warehouse import clear_partitions, write_table
from stagehand.sources.engines import WarehouseEngine

ENTRY = "entry_id long, db_name string, table_name string, account_id long, amount decimal(19,2), txn_day date, posted_at timestamp_ntz, status string, currency string, memo string"


def name(kind: str) -> str:
    return f"recovery_tests.{kind}_{uuid.uuid4().hex[:8]}"


def copy(no: int, sql: str, target: str, mode: str) -> Step:
    return Step(no, no, f"s{no}", Source("hive", "", sql), Destination("hive", target, mode))


def entries(spark, rows):
    """Made-up ledger rows from (entry, table, day, posting time, status)."""
    data = [(e, "d", t, 1, None, None, None, s, None, None, day, at) for e, t, day, at, s in rows]
    df = spark.createDataFrame(data, ENTRY.replace("txn_day date", "x1 string").replace("posted_at timestamp_ntz", "x2 string") + ", day string, at string")
    return df.selectExpr("entry_id", "db_name", "table_name", "account_id", "amount", "cast(day as date) txn_day", "cast(at as timestamp_ntz) posted_at", "status", "currency", "memo")


def test_a_journal_skips_finished_steps(spark):
    target, run = name("target"), uuid.uuid4().hex
    steps = [copy(i, f"select {i} as id", target, "append") for i in (1, 2, 3)]
    write_table(spark.range(0).selectExpr("cast(id as int) id"), target, mode="overwrite")
    assert len(run_steps(steps[:2], {"hive": WarehouseEngine(spark)}, RunJournal(spark, run))) == 2
    other = spark.newSession()
    assert [r.step_no for r in run_steps(steps, {"hive": WarehouseEngine(other)}, RunJournal(other, run))] == [3]
    assert run_steps(steps, {"hive": WarehouseEngine(spark)}, RunJournal(spark, run)) == []
    spark.catalog.refreshTable(target)
    assert sorted(r.id for r in spark.table(target).collect()) == [1, 2, 3]


def test_an_append_that_was_cut_off_is_not_repeated(spark):
    target, journal, engines = name("target"), RunJournal(spark, uuid.uuid4().hex), {"hive": WarehouseEngine(spark)}
    write_table(spark.range(2), target, mode="overwrite")
    step = copy(1, "select cast(5 as bigint) as id", target, "append")
    assert journal.begin(step, engines)
    assert journal.begin(step, engines)  # nothing was written yet
    write_table(spark.range(1), target, mode="append")
    with pytest.raises(UnclearStepError):
        journal.begin(step, engines)
    journal.settle(step, 1)
    assert not journal.begin(step, engines)


def test_readers_see_whole_runs_only(spark):
    first, second, view = name("first"), name("second"), name("view")
    engines = {"hive": WarehouseEngine(spark)}
    both = f"select * from {first} union all select * from {second}"

    def run(value: str, fails: bool = False):
        last = "select * from no_such_table" if fails else f"select concat(v, '!') as v from {first}"
        return run_and_publish(spark, [copy(1, f"select '{value}' as v", first, "error"), copy(2, last, second, "error")], engines, view, both)

    def shown():
        return sorted(r.v for r in spark.table(view).collect())

    spark.sql("CREATE DATABASE IF NOT EXISTS recovery_tests")
    run("a")
    assert shown() == ["a", "a!"]
    reading = spark.table(view)
    assert run("b", fails=True)[-1].status == "FAILED"
    assert shown() == ["a", "a!"]
    run("c")
    assert shown() == ["c", "c!"]
    assert sorted(r.v for r in reading.collect()) == ["a", "a!"]  # a query that began earlier still finds its files
    run("d")
    assert shown() == ["d", "d!"]


@pytest.mark.parametrize("mode, again", [("ignore", 0), ("append", 1)])
def test_the_same_job_twice(spark, mode, again):
    target = name("target")
    step = copy(1, "select 1 as id", target, mode)
    counts = [run_steps([step], {"hive": WarehouseEngine(spark)})[0].rows_written for _ in range(2)]
    assert counts == [1, again]
    assert spark.table(target).count() == 1 + again


def test_other_months_survive_a_forgotten_table(spark):
    target = name("months")
    for month in ("202401", "202402"):
        write_table(spark.createDataFrame([(1, month)], "id int, m string"), target, mode="overwrite", partition_by="m")
        spark.sql(f"DROP TABLE {target}")  # as a catalog in memory does when its session ends
    write_table(spark.createDataFrame([(2, "202402")], "id int, m string"), target, mode="overwrite", partition_by="m")
    assert sorted(map(tuple, spark.table(target).collect())) == [(1, "202401"), (2, "202402")]


def test_clearing_partitions_with_quotes_and_nulls(spark):
    target = name("parts")
    rows = spark.createDataFrame([(1, "a'b\\"), (2, "c"), (3, None)], "id int, m string")
    write_table(rows, target, partition_by="m")
    clear_partitions(target, spark.createDataFrame([("a'b\\",), ("unknown",)], "m string"))
    assert sorted(r.id for r in spark.table(target).collect()) == [2, 3]
