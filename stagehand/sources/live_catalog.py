"""Listing the tables of a live database, so that monthly jobs find their shards.

A listing has one row per object: ``db_name``, ``table_name`` and ``table_kind``
(``T`` or ``V``).  Every shard lookup takes it in place of a stored listing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.names import clean_name
from stagehand.sources.jdbc import ConnectionProfile, read_query

LISTING_SCHEMA = "db_name string, table_name string, table_kind string"


def session_listing(spark: SparkSession, databases: Iterable[str]) -> DataFrame:
    """The tables and persistent views of some databases of the session catalog, as they are now."""
    rows = []
    for db in sorted(set(databases)):
        # The catalog's names lie in the driver already; a union of the answers would grow a plan with the number of databases.
        views = {v.viewName for v in spark.sql(f"SHOW VIEWS IN `{db}`").collect() if not v.isTemporary}
        tables = spark.sql(f"SHOW TABLES IN `{db}`").collect()
        rows += [(db.lower(), t.tableName.lower(), "V" if t.tableName in views else "T") for t in tables if not t.isTemporary]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def teradata_listing_sql(databases: Iterable[str]) -> str:
    """The query that lists the tables and views of some Teradata databases."""
    names = ", ".join("'" + db.strip().lower().replace("'", "''") + "'" for db in sorted(set(databases)))
    return (
        "select trim(databasename) as db_name, trim(tablename) as table_name, trim(tablekind) as table_kind "
        f"from dbc.tables where tablekind in ('T', 'O', 'V') and lower(trim(databasename)) in ({names})"
    )


def teradata_listing(spark: SparkSession, profile: ConnectionProfile, databases: Iterable[str]) -> DataFrame:
    """The tables and views of some Teradata databases, read over one connection."""
    rows = read_query(spark, profile, "dbc", teradata_listing_sql(databases), {"single_connection": True})
    kind = F.when(F.upper(F.trim("table_kind")) == "V", "V").otherwise("T")  # O is a table without a primary index
    return rows.select(clean_name("db_name").alias("db_name"), clean_name("table_name").alias("table_name"), kind.alias("table_kind"))
