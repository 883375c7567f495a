"""Warehouse writes: every save mode, guards against silent data loss, file counts and views."""

from __future__ import annotations

import glob
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stagehand.sinks.warehouse import (
    SchemaMismatchError,
    SelfOverwriteError,
    TableExistsError,
    publish_view,
    table_location,
    validate_mode,
    write_table,
)


def name():
    return f"sink_tests.t_{uuid.uuid4().hex[:8]}"


def rows(spark, pairs, schema="k bigint, m string"):
    return spark.createDataFrame(pairs, schema)


def content(spark, table):
    return sorted(tuple(r) for r in spark.table(table).collect())


def test_modes(spark):
    t = name()
    write_table(rows(spark, [(1, "a")]), t)
    with pytest.raises(TableExistsError):
        write_table(rows(spark, [(2, "b")]), t, mode=None)
    write_table(rows(spark, [(2, "b")]), t, mode="ignore")
    assert content(spark, t) == [(1, "a")]
    write_table(rows(spark, [(2, "b")]), t, mode=" Append ")
    assert content(spark, t) == [(1, "a"), (2, "b")]
    write_table(rows(spark, [(3, "c")]), t, mode="overwrite")
    assert content(spark, t) == [(3, "c")]
    with pytest.raises(ValueError):
        write_table(rows(spark, [(4, "d")]), t, mode="upsert")
    assert content(spark, t) == [(3, "c")]
    assert validate_mode(None) == "error"


def test_self_overwrite_and_self_drop_are_refused(spark):
    t = name()
    write_table(rows(spark, [(1, "a"), (2, "b")]), t)
    again = spark.table(t).where(F.col("k") > 1)
    with pytest.raises(SelfOverwriteError):
        write_table(again, t, mode="overwrite")
    with pytest.raises(SelfOverwriteError):
        write_table(again, t, mode="append", drop_table=True)
    assert content(spark, t) == [(1, "a"), (2, "b")]


def test_overwrite_replaces_only_written_partitions(spark):
    t = name()
    write_table(rows(spark, [(1, "202401"), (2, "202402")]), t, partition_by="m")
    write_table(rows(spark, [(3, "202402")]), t, mode="overwrite", partition_by="m")
    assert content(spark, t) == [(1, "202401"), (3, "202402")]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "static"


def test_definition_changes_only_with_drop(spark):
    t = name()
    write_table(rows(spark, [(1, Decimal("1.50"))], "k bigint, amount decimal(19,2)"), t, keep_decimals=True)
    new = rows(spark, [(1, 7, Decimal("2.25"))], "k bigint, account bigint, amount decimal(19,2)")
    with pytest.raises(SchemaMismatchError):
        write_table(new, t, mode="overwrite")
    assert content(spark, t) == [(1, Decimal("1.50"))]
    write_table(new, t, mode="overwrite", drop_table=True)
    assert spark.table(t).schema.simpleString() == "struct<k:bigint,account:bigint,amount:double>"
    assert content(spark, t) == [(1, 7, 2.25)]


def test_old_dates_become_text_for_old_readers(spark):
    t = name()
    df = spark.sql("select 1L k, date'2024-02-29' d, named_struct('d', date'2024-01-01') s")
    write_table(df, t, hive_version="1.1.0")
    assert spark.table(t).schema.simpleString() == "struct<k:bigint,d:string,s:struct<d:date>>"
    t2 = name()
    write_table(df, t2, hive_version="1.10.0")
    assert spark.table(t2).schema["d"].dataType.simpleString() == "date"


def test_files_per_partition_are_capped(spark):
    t = name()
    df = spark.range(0, 5000, numPartitions=16).select(F.col("id").alias("k"), (F.col("id") % 3).cast("string").alias("m"))
    write_table(df, t, partition_by="m", num_partitions=2)
    location = table_location(spark, t).replace("file:", "")
    for folder in glob.glob(os.path.join(location, "m=*")):
        assert len(glob.glob(os.path.join(folder, "*.parquet"))) <= 2
    assert spark.table(t).count() == 5000
    assert spark.table(t).where("m = '1'").count() == 1667


def test_stale_folder_does_not_block_a_new_table(spark):
    t = name()
    write_table(rows(spark, [(1, "a")]), t)
    spark.catalog.dropTempView("nothing")
    spark.sql(f"ALTER TABLE {t} SET TBLPROPERTIES ('x'='y')")
    location = table_location(spark, t)
    spark.sql(f"DROP TABLE {t}")
    assert os.path.isdir(location.replace("file:", ""))
    with pytest.raises(TableExistsError):
        write_table(rows(spark, [(2, "b")]), t)
    assert content(spark, t) == [(1, "a")]
    spark.sql(f"DROP TABLE {t}")
    write_table(rows(spark, [(2, "b")]), t, mode="overwrite")
    assert content(spark, t) == [(2, "b")]


def test_view_shows_later_appends(spark):
    t, v = name(), name()
    write_table(rows(spark, [(1, "a")]), t)
    publish_view(spark, t, v)
    publish_view(spark, t, v)
    write_table(rows(spark, [(2, "b")]), t, mode="append")
    assert content(spark, v) == [(1, "a"), (2, "b")]
    rows(spark, [(9, "z")]).createOrReplaceTempView("tmp_rows")
    with pytest.raises(AnalysisException):
        publish_view(spark, "tmp_rows", name())
