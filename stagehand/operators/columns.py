"""One set of columns for all tables of a monthly family, whose shards may have drifted apart."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.names import clean_name, shard_family
from stagehand.operators.catalog import catalog_objects, shards

WHOLE_TYPES = ["SMALLINT", "INTEGER", "BIGINT"]
_TEXT = r"^(?:VAR)?CHAR\s*\(\s*([0-9]+)\s*\)$"
_DECIMAL = r"^DECIMAL\s*\(\s*([0-9]+)\s*,\s*([0-9]+)\s*\)$"


def _common_type(declared: Column) -> Column:
    """Aggregate: a type that holds the values of all declared ones, or null."""
    width = F.regexp_extract(declared, _TEXT, 1)
    whole = F.regexp_extract(declared, _DECIMAL, 1)
    scale = F.regexp_extract(declared, _DECIMAL, 2).try_cast("int")
    rank = F.array_position(F.array(*map(F.lit, WHOLE_TYPES)), declared)
    most_scale, most_whole = F.max(scale), F.max(whole.try_cast("int") - scale)
    decimal = F.when(most_scale + most_whole <= 38, F.format_string("DECIMAL(%d,%d)", most_scale + most_whole, most_scale))
    return (
        F.when(F.min(declared) == F.max(declared), F.min(declared))
        .when(F.every(rank > 0), F.element_at(F.array(*map(F.lit, WHOLE_TYPES)), F.max(rank).cast("int")))
        .when(F.every(width != ""), F.format_string("VARCHAR(%d)", F.max(width.try_cast("int"))))
        .when(F.every(whole != ""), decimal)
    )


def family_tables(listing: DataFrame) -> DataFrame:
    """(db, family, table_name, tvm_id) of every listed shard and of the live tables of their families."""
    objects = catalog_objects(listing).select("db", F.col("name").alias("table_name"), "tvm_id")
    own = objects.withColumn("family", shard_family(F.col("table_name"))).where("family is not null")
    families = shards(listing).select("db", F.col("family").alias("table_name")).distinct()
    live = objects.join(families, ["db", "table_name"]).withColumn("family", F.col("table_name"))
    return own.unionByName(live).select("db", "family", "table_name", "tvm_id")


def shard_column_plan(listing: DataFrame, columns: DataFrame) -> DataFrame:
    """Per table of a family and column of any of its tables: where the table has it, and the type all can take.

    ``source_position`` is null if the table lacks the column, ``target_type`` if no type
    holds the values of all tables.
    """
    declared = columns.select(
        "tvm_id", F.upper(F.trim("column_name")).alias("column_name"), "column_id", F.upper(F.trim("column_type")).alias("column_type")
    )
    # Of equally named columns of a table, the first counts.
    declared = declared.groupBy("tvm_id", "column_name").agg(F.min(F.struct("column_id", "column_type")).alias("c"))
    declared = declared.select("tvm_id", "column_name", "c.*")
    described = family_tables(listing).join(declared.select("tvm_id").distinct(), "tvm_id")
    tables = described.groupBy("db", "family", "table_name").agg(F.min("tvm_id").alias("tvm_id"))
    held = tables.join(declared, "tvm_id")
    wanted = held.groupBy("db", "family", "column_name").agg(_common_type(F.col("column_type")).alias("target_type"))
    places = held.select("db", "family", "table_name", "column_name", F.col("column_id").alias("source_position"))
    plan = tables.drop("tvm_id").join(wanted, ["db", "family"]).join(places, ["db", "family", "table_name", "column_name"], "left")
    return plan.select("db", "family", "table_name", "column_name", F.col("source_position").cast("int"), "target_type")


def spark_type(declared: str | None) -> str | None:
    """The Spark type of a declared database type; None if it may stay as the database gives it."""
    kind = (declared or "").strip().upper()
    if re.match(_TEXT, kind):
        return "string"
    if re.match(_DECIMAL, kind):
        return kind.lower()
    return {"SMALLINT": "smallint", "INTEGER": "int", "BIGINT": "bigint", "DATE": "date"}.get(kind)


def family_columns(listing: DataFrame, columns: DataFrame, family: str) -> dict[str, str | None]:
    """Lower-case column names of family ``db.T`` with the Spark type that fits all its tables."""
    db, _, name = family.strip().lower().partition(".")
    own = listing.where((clean_name("db_name") == db) & clean_name("table_name").startswith(name))
    plan = shard_column_plan(own, columns).where(F.col("family") == name).select("column_name", "target_type").distinct()
    return {r["column_name"].lower(): spark_type(r["target_type"]) for r in plan.collect()}


def with_common_types(rows: DataFrame, columns: dict[str, str | None]) -> DataFrame:
    """``rows`` with each column that the plan knows in its common type; others stay as they are."""
    return rows.select(*(F.col(f"`{c}`").cast(t).alias(c) if (t := columns.get(c.lower())) else F.col(f"`{c}`") for c in rows.columns))
