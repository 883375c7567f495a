"""Writes that must not lose rows, SQL text or range bounds."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from stagehand.functions.variables import render
from stagehand.operators.splits import range_split_counts
from stagehand.sinks.warehouse import TableExistsError, default_location, write_table


def forgotten(spark, parts=None) -> str:
    """A table whose files are there but which the catalog no longer lists."""
    table = f"safe_{uuid.uuid4().hex[:8]}"
    df = spark.createDataFrame([(1, "202401")], "id int, yyyymm string")
    writer = df.write.option("path", default_location(spark, table))
    (writer.partitionBy(parts) if parts else writer).saveAsTable(table)
    spark.sql(f"DROP TABLE {table}")
    return table


@pytest.mark.parametrize("parts", [None, "yyyymm"])
def test_only_an_overwrite_replaces_files(spark, parts):
    new = spark.createDataFrame([(2, "202402")], "id int, yyyymm string")
    table = forgotten(spark, parts)
    write_table(new, table, mode="append", partition_by=parts)
    assert sorted(r.id for r in spark.table(table).collect()) == [1, 2]
    table = forgotten(spark, parts)
    write_table(new, table, mode="ignore", partition_by=parts)
    assert [r.id for r in spark.table(table).collect()] == [1]
    with pytest.raises(TableExistsError):
        write_table(new, forgotten(spark, parts), mode="error", partition_by=parts)


def test_a_recreated_table_keeps_no_old_partition(spark):
    table = forgotten(spark, "yyyymm")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        write_table(spark.createDataFrame([(2, "202402")], "id int, yyyymm string"), table, mode="overwrite", drop_table=True, partition_by="yyyymm")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [r.id for r in spark.table(table).collect()] == [2]


def test_sql_after_a_variable_without_value_stays(spark):
    bound = F.array(F.struct(F.lit("M").alias("name"), F.lit(None).cast("string").alias("value")))
    text = "select * from t$M where status = 'BOOKED'"
    assert spark.range(1).select(render(F.lit(text), bound).alias("x")).first().x == text


def test_wide_bounds_split_exactly(spark):
    top = 1 << 62
    df = spark.createDataFrame([(0,), (top // 4 - 1,), (top // 4,), (top - 1,), (None,)], "c long")
    rows = range_split_counts(df, "c", 0, top, 4).orderBy("partition").collect()
    assert [r.n_rows for r in rows] == [3, 1, 0, 1]
    assert [r.lower for r in rows] == [None, top // 4, top // 2, 3 * (top // 4)]
