"""Shards whose columns drifted apart, read as one table; parameters of warehouse SQL; changed months."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from stagehand.operators.columns import family_columns, shard_column_plan
from stagehand.operators.reconcile import changed_months, month_fingerprints
from stagehand.plans.jobs import bound_parameter_query
from stagehand.plans.transfer import Source, Step, read_step
from stagehand.sources.engines import WarehouseEngine

LISTING = [(1, "OPS", "T"), (2, "ops", "t202401 "), (3, "ops", "T202402"), (4, "ops", "other")]
COLUMNS = [
    (1, "ID", 1, "BIGINT"), (1, "AMOUNT", 2, "DECIMAL(10,4)"), (1, "NAME", 3, "varchar(20)"),
    (2, "id ", 2, "INTEGER"), (2, "NAME", 1, "CHAR(30)"), (2, "AMOUNT", 3, "decimal(19,2)"),
    (3, "ID", 1, "SMALLINT"), (3, "BATCH", 2, "JSON"), (3, "id", 9, "DATE"), (3, "AMOUNT", 4, "DECIMAL(38,0)"),
    (4, "ID", 1, "DATE"),
]


def tables(spark):
    return (
        spark.createDataFrame(LISTING, "tvm_id long, db_name string, table_name string").selectExpr("*", "'T' as table_kind", "timestamp_ntz'2024-01-01' as created_at"),
        spark.createDataFrame(COLUMNS, "tvm_id long, column_name string, column_id int, column_type string"),
    )


def test_plan_of_a_drifted_family(spark):
    plan = {(r.table_name, r.column_name): (r.source_position, r.target_type) for r in shard_column_plan(*tables(spark)).collect()}
    assert len(plan) == 12 and {t for t, _ in plan} == {"t", "t202401", "t202402"}
    assert plan["t202401", "ID"] == (2, "BIGINT") and plan["t202402", "ID"] == (1, "BIGINT")
    assert plan["t202402", "NAME"] == (None, "VARCHAR(30)") and plan["t202402", "BATCH"] == (2, "JSON")
    assert plan["t", "AMOUNT"] == (2, None)  # 38 digits before and 4 after the point are too many


def test_a_monthly_read_unites_drifted_shards(spark):
    listing, columns = tables(spark)
    spark.sql("create database if not exists drifted")
    spark.sql("create or replace view drifted.t202401 as select 'x' as name, 1 as id")
    spark.sql("create or replace view drifted.t202402 as select cast(2 as smallint) as id, 'b' as batch")
    step = Step(1, 1, "s", Source("hive", "drifted.t", "select * from $table", "M"))
    reads = [("t202401", "202401"), ("t202402", "202402")]
    df = read_step(step, {"hive": WarehouseEngine(spark)}, reads, family_columns(listing, columns, "ops.t"))
    assert df.schema["id"].dataType.simpleString() == "bigint"
    assert sorted((r.id, r.name, r.batch, r.yyyymm) for r in df.collect()) == [(1, "x", None, "202401"), (2, None, "b", "202402")]
    with pytest.raises(PySparkException):
        read_step(step, {"hive": WarehouseEngine(spark)}, reads).collect()


def test_parameters_are_never_read_as_sql(spark, scratch_dir):
    odd, value = "d`b.ta'ble; x", "a' OR 1=1 -- \\ \n\"$DAY\" /*"
    rows = [(1, 1, None, dt.date(2024, 1, 1), s, odd.split(".")[0], odd.split(".")[1]) for s in (value, value.upper(), None, "b")]
    rows += [(2, 1, None, None, "b", "d`b", "ta'ble; x"), (3, 1, None, dt.date(2024, 1, 1), "b", "d`b", "other")]
    schema = "entry_id long, account_id long, amount decimal(19,2), txn_day date, status string, db_name string, table_name string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/ledger_rows.parquet")
    got = bound_parameter_query(spark, scratch_dir, odd, "2024-01-01", value).collect()
    assert sorted((r.entry_id, r.status, r.label) for r in got) == [(1, value.upper(), value), (1, "b", value)]
    assert bound_parameter_query(spark, scratch_dir, odd, "2024-01-01", None).count() == 0
    with pytest.raises(PySparkException, match="UNBOUND_SQL_PARAMETER"):
        WarehouseEngine(spark).query("select :nobody", args={"other": 1})


def test_swapped_amounts_change_a_month(spark):
    schema = "entry_id long, account_id int, amount decimal(19,2), txn_day date, status string, db_name string, family string, yyyymm string"

    def month(m, *rows):
        return [(e, account, amount, None, None, "d", "f", m) for e, account, amount in rows]

    from decimal import Decimal as D

    source = month("1", (1, 5, D(1)), (2, 5, D(2))) + month("2", (1, None, None), (1, None, None)) + month("3", (1, None, D(7))) + month("5", (1, 1, None))
    loaded = month("1", (1, 5, D(2)), (2, 5, D(1))) + month("2", (1, None, None), (1, None, None)) + month("4", (1, 1, None)) + month("5", (1, 1, None), (1, 1, None))
    prints = [month_fingerprints(spark.createDataFrame(rows, schema)) for rows in (source, loaded)]
    assert {r.yyyymm: r.change for r in changed_months(*prints).collect()} == {
        "1": "changed", "2": "unchanged", "3": "never_loaded", "4": "not_in_source", "5": "changed"
    }
