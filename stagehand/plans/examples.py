"""Tables that the example jobs work on when none is named.

Each job has a preferred example.  A data folder without it gives the first
table, by name, that can take its place, so every job has rows to work on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.names import family_of
from stagehand.operators.catalog import latest_shard
from stagehand.session import read_table

MONTHLY_FAMILY = "ops_stage.orders_aaaa"
SECOND_FAMILY = "fin_mart.chargebacks_aaac"
ONE_TIME_TABLE = "fin_mart.transfers_aaab"
RUN_DATE = "2025-01-15"
#: The two months before the reporting period of the run date, the last one first.
LAST_MONTHS = ("202412", "202411")


def _first(tables: DataFrame, preferred: str) -> str:
    """The preferred table if it is one of ``tables`` (``db, name``), else their first by name."""
    other = F.concat_ws(".", "db", "name") != preferred
    row = tables.orderBy(other, "db", "name").first()
    return f"{row['db']}.{row['name']}" if row else preferred


def _held(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's tables by family: ``db, name`` and the names of up to four of them that matter here."""
    ledger = read_table(spark, data_dir, "ledger_rows").select(F.col("db_name").alias("db"), family_of(F.col("table_name")).alias("name"), "table_name")
    suffix = F.substring("table_name", F.length("name") + 1, F.lit(6))
    has = [F.bool_or(suffix == s).alias(f"has_{s}") for s in ("", *LAST_MONTHS)]
    return ledger.groupBy("db", "name").agg(*has, F.bool_or(suffix != "").alias("sharded"))


def example_family(spark: SparkSession, data_dir: str, preferred: str = MONTHLY_FAMILY, apart_from: str | None = None) -> str:
    """A monthly family with rows in its live table and its shards of the last two months.

    No later shard is listed.  ``apart_from`` is a family whose database is left out.
    """
    latest = latest_shard(read_table(spark, data_dir, "catalog_listing")).where(F.col("yyyymm") == LAST_MONTHS[0])
    held = _held(spark, data_dir).where(" and ".join(f"`has_{s}`" for s in ("", *LAST_MONTHS)))
    found = held.join(latest.select("db", F.col("family").alias("name")), ["db", "name"], "left_semi")
    if apart_from:
        found = found.where(F.col("db") != apart_from.partition(".")[0])
    return _first(found, preferred)


def example_table(spark: SparkSession, data_dir: str) -> str:
    """A one-time table: one with rows and without monthly shards."""
    return _first(_held(spark, data_dir).where("not sharded"), ONE_TIME_TABLE)
