"""Multi-step transfers on made-up job definitions over the real extract and catalog."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from stagehand.plans.transfer import point_sql_at
from stagehand.sources.jdbc import ConnectionProfile

STEP_SCHEMA = (
    "step_id bigint, version int, job_name string, step_no int, step_name string, src_engine string, src_type string, "
    "src_table string, src_sql string, src_vars array<struct<name:string,func:string,trace_num:int,fmt:string>>, "
    "src_jdbc struct<num_partitions:int,partition_column:string,lower_bound:bigint,upper_bound:bigint,fetchsize:int>, "
    "dst_engine string, dst_table string, dst_mode string, dst_format string, dst_partition_by array<string>, "
    "dst_num_partitions int, dst_drop_table boolean, dst_vars array<struct<name:string,func:string,trace_num:int,fmt:string>>, "
    "dst_jdbc struct<batchsize:int,num_partitions:int>, hive_version string, updated_at timestamp"
)
# Made-up connection profile; host and password are placeholders.
PROFILE = ConnectionProfile(
    engine="teradata", url="teradata://td.example.invalid", driver="td.Driver", user="u", password="p",
    reader={"num_partitions": 4}, writer={"batchsize": 100, "num_partitions": 2},
)
MONTH_VAR = [("YYYYMM", "add_month", -1, "%Y%m")]


def step(sid, no, src_engine, src_type, src_table, sql, dst_engine, dst_table, mode="overwrite", partition_by=None, src_vars=None, job="job_t"):
    return (sid, 1, job, no, f"s{no}", src_engine, src_type, src_table, sql, src_vars, None, dst_engine, dst_table, mode,
            "parquet", partition_by, None, False, None, None, "2.3.9", dt.datetime(2024, 1, 1))


def test_point_sql_at_replaces_whole_names_only():
    sql = "select * from ops_stage.orders_aaaa o join orders_aaaa_x x on x.k = o.k where note = 'orders_aaaa2'"
    out = point_sql_at(sql, "ops_stage.orders_aaaa", "ops_stage.orders_aaaa202412")
    assert out == "select * from ops_stage.orders_aaaa202412 o join orders_aaaa_x x on x.k = o.k where note = 'orders_aaaa2'"
    assert point_sql_at("select * from orders_aaaa", "ops_stage.orders_aaaa", "ops_stage.orders_aaaa202412") == "select * from orders_aaaa202412"
    assert point_sql_at("select * from $table", "ops_stage.orders_aaaa", "ops_stage.t1") == "select * from ops_stage.t1"
