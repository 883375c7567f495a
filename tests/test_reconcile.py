"""Loads compared with their source, entry histories, and tables stored as folders, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from stagehand.operators import ledger, reconcile
from stagehand.plans import jobs
from stagehand.plans.transfer import point_sql_at

LEDGER = "entry_id long, db_name string, table_name string, account_id long, amount decimal(19,2), txn_day date, posted_at timestamp_ntz, status string, currency string, memo string"
LOADED = "entry_id long, db_name string, family string, yyyymm string, account_id long, amount decimal(19,2), txn_day date, status string"
DAY = dt.date(2024, 1, 2)


def row(entry, table, amount=None, hour=0, status="BOOKED", memo=None):
    return entry, "d", table, 1, amount and Decimal(amount), DAY, dt.datetime(2024, 1, 2, hour), status, "EUR", memo


def test_partial_and_missing_loads(spark):
    source = spark.createDataFrame([row(1, "t202401", "5"), row(1, "t202401", "5"), row(2, "t202402"), row(3, "t202403"), row(4, "t")], LEDGER)
    loaded = spark.createDataFrame([(1, "d", "t", "202401", 1, Decimal(5), DAY, "BOOKED"), (2, "d", "t", "202402", 1, None, DAY, "BOOKED"), (9, "d", "t", "202312", 1, None, DAY, None)], LOADED)
    months = {r.yyyymm: (r.n_source, r.n_loaded, r.source_total, r.loaded_total, r.matches) for r in reconcile.shard_row_reconciliation(source, loaded).collect()}
    assert months == {"202401": (2, 1, Decimal(10), Decimal(5), False), "202402": (1, 1, None, None, True), "202403": (1, 0, None, None, False)}
    diff = {(r.entry_id, r.yyyymm, r.n_source, r.n_loaded) for r in reconcile.loaded_row_diff(source, loaded).collect()}
    assert diff == {(1, "202401", 2, 1), (3, "202403", 1, 0)}


def test_text_wider_than_its_target(spark):
    source = spark.createDataFrame([row(1, "t", memo="é" * 256), row(2, "t", memo="x" * 255), row(3, "t", status="BOOKED ")], LEDGER)
    connections = spark.createDataFrame([(" Teradata", "u"), ("postgresql", "u"), ("hive", None)], "engine string, url string")
    types = spark.createDataFrame([("POSTGRESQL ", "Status", "varchar(6)"), ("postgresql", "status", "char(9)"), ("postgresql", "memo", "text")], "engine string, column_name string, column_type string")
    found = {tuple(r) for r in reconcile.text_width_overflow(source, connections, types).collect()}
    assert found == {("teradata", "d", "t", "memo", 255, 256, 1), ("postgresql", "d", "t", "status", 6, 7, 1)}


def test_versions_of_an_entry_follow_each_other(spark):
    source = spark.createDataFrame([row(1, "t", hour=3), row(1, "t", hour=1), row(1, "t202401", hour=1, status="X"), row(1, "t", hour=1)], LEDGER)
    found = [(r.valid_from.hour, r.valid_to and r.valid_to.hour, r.status, r.is_current) for r in ledger.entry_history(source).orderBy("valid_from").collect()]
    assert found == [(1, 3, "BOOKED", False), (3, None, "BOOKED", True)]


def test_only_names_of_tables_are_pointed_elsewhere():
    sql = "select orders.id, 'orders' src /* orders */ from db.orders -- orders"
    assert point_sql_at(sql, "db.orders", "db.orders202401") == "select orders202401.id, 'orders' src /* orders */ from db.orders202401 -- orders"


def test_step_query_runs_on_each_month(spark, sf001):
    rows = jobs.monthly_step_query(spark, sf001).collect()
    assert {r.source for r in rows} == {"orders_aaaa"} and len({r.yyyymm for r in rows}) == 2
    assert len({(r.status, r.yyyymm) for r in rows}) == len(rows)


def test_tables_stored_as_folders_and_smaller_reruns(spark, sf001, scratch_dir):
    path = os.path.join(scratch_dir, "ledger_rows.parquet")
    rows = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    rows.repartition(3).write.parquet(path)
    late = rows.where("date_trunc('month', posted_at) > date_trunc('month', txn_day)").count()
    assert jobs.stream_late_row_alerts(spark, scratch_dir).count() == late > 0
    assert jobs.stream_ledger_month_totals(spark, scratch_dir).agg(F.sum("n_rows")).first()[0] == rows.count()
    jobs.ingest_ledger_extract(spark, scratch_dir)
    jobs.upsert_ledger_entries(spark, scratch_dir)
    few = rows.where("entry_id % 20 = 0")
    few.write.mode("overwrite").parquet(path)
    assert jobs.upsert_ledger_entries(spark, scratch_dir).count() == few.select("entry_id").distinct().count()
    assert jobs.ingest_ledger_extract(spark, scratch_dir).count() == few.where("amount is not null and txn_day is not null").count()
