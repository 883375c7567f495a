"""Engines a transfer step reads from and writes to.

Each step names an engine: ``hive`` is the Spark session catalog, and any
other name is a JDBC database described by a connection profile.  An engine
runs a step's SQL (inside the database, as a derived table) and writes a
DataFrame to one of its tables; ``write`` returns False if the save mode kept an
existing table as it was.  :class:`ExtractEngine` serves reads from a
combined extract instead of a live database, with the same interface, for
archived extracts or when the database cannot be reached.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import Any, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from stagehand.sinks.jdbc import split_target, write_jdbc, write_options
from stagehand.sinks.warehouse import validate_mode, write_table
from stagehand.sources.extract import ExtractCatalog
from stagehand.sources.jdbc import ConnectionProfile, derived_table, read_options, read_query, replace_names, strip_statement


class Engine(Protocol):
    name: str

    def query(
        self, sql: str, db: str | None = None, tables: Iterable[str] = (), options: dict[str, Any] | None = None, args: dict[str, Any] | None = None
    ) -> DataFrame: ...

    def write(self, df: DataFrame, table: str, mode: str | None, **options: Any) -> bool: ...

    def row_count(self, table: str) -> int: ...


class WarehouseEngine:
    """The Spark session catalog (the ``hive`` engine)."""

    name = "hive"

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def query(
        self, sql: str, db: str | None = None, tables: Iterable[str] = (), options: dict[str, Any] | None = None, args: dict[str, Any] | None = None
    ) -> DataFrame:
        """Run SQL over warehouse tables.

        ``args`` are the values of its ``:name`` markers.  They are never read as SQL, so they
        may hold anything; ``IDENTIFIER(:name)`` takes the name of a table (see :func:`quoted_name`).
        """
        return self.spark.sql(strip_statement(sql), args=args)

    def row_count(self, table: str) -> int:
        """Rows of a table now, those written by other sessions included; 0 without such a table."""
        if not self.spark.catalog.tableExists(table):
            return 0
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table).count()

    def write(self, df: DataFrame, table: str, mode: str | None, **options: Any) -> bool:
        return write_table(
            df,
            table,
            mode=mode,
            table_format=options.get("table_format") or "parquet",
            partition_by=options.get("partition_by"),
            num_partitions=options.get("num_partitions"),
            drop_table=bool(options.get("drop_table")),
            hive_version=options.get("hive_version"),
            keep_decimals=bool(options.get("keep_decimals")),
        )


class JdbcEngine:
    """A relational database reached over JDBC."""

    def __init__(self, spark: SparkSession, profile: ConnectionProfile):
        self.spark = spark
        self.profile = profile
        self.name = profile.engine

    def query(
        self, sql: str, db: str | None = None, tables: Iterable[str] = (), options: dict[str, Any] | None = None, args: dict[str, Any] | None = None
    ) -> DataFrame:
        if not db:
            raise ValueError("a JDBC query needs the database name")
        _refuse_args(args)
        return read_query(self.spark, self.profile, db, sql, options)

    def has_table(self, table: str) -> bool:
        """Whether the database can read ``db.table``."""
        db, name = split_target(table)
        try:
            read_query(self.spark, self.profile, db, f"select 1 as found from {name} where 1 = 0", {"single_connection": True})
        except (Py4JJavaError, PySparkException):
            return False  # each database has an error of its own for this; a lost connection shows again in the write
        return True

    def row_count(self, table: str) -> int:
        db, name = split_target(table)
        if not self.has_table(table):
            return 0
        return int(read_query(self.spark, self.profile, db, f"select count(*) as n from {name}", {"single_connection": True}).first()[0])

    def write(self, df: DataFrame, table: str, mode: str | None, **options: Any) -> bool:
        if validate_mode(mode) == "ignore" and self.has_table(table):
            return False
        jdbc = dict(options.get("jdbc") or {})
        write_jdbc(df, self.profile, table, mode, jdbc, jdbc.pop("column_types", None))
        return True


class ExtractEngine:
    """A database engine served from a combined extract, for archived extracts.

    Source tables are read from the extract.  Each engine keeps its own
    namespace in the session catalog (``<engine>__<db>``), as separate
    databases would: tables a step writes land there, and a later step on
    the same engine reads them back, while a warehouse table of the same name
    stays separate.  Unqualified names in a step's SQL resolve in the step's
    database, and the step's own database qualifiers are pointed at the
    engine's namespace.  With a connection profile, reads and writes build
    the same options a live JDBC connection would, so the connection cap and
    the credential rule apply.

    While a query is analysed the session's current database is switched to
    the step's namespace and then restored, so one session should not run
    steps of this engine from several threads at once.
    """

    def __init__(self, spark: SparkSession, extract: ExtractCatalog, name: str = "extract", profile: ConnectionProfile | None = None):
        self.spark = spark
        self.extract = extract
        self.name = name
        self.profile = profile

    def namespace(self, db: str) -> str:
        """Session-catalog database holding this engine's database ``db``."""
        return f"{self.name}__{db.strip().lower()}"

    def resolve(self, table: str) -> str:
        """Session-catalog name of this engine's table ``db.table``."""
        db, _, name = table.strip().lower().partition(".")
        return f"{self.namespace(db)}.{name}"

    def table(self, table: str) -> DataFrame:
        """Rows of this engine's table ``db.table`` (one a step wrote, or a mounted source)."""
        return self.spark.table(self.resolve(table))

    def row_count(self, table: str) -> int:
        return self.table(table).count() if self.spark.catalog.tableExists(self.resolve(table)) else 0

    def query(
        self, sql: str, db: str | None = None, tables: Iterable[str] = (), options: dict[str, Any] | None = None, args: dict[str, Any] | None = None
    ) -> DataFrame:
        _refuse_args(args)
        if self.profile is not None:
            # The options a live read of this engine would use; this enforces the
            # connection cap and the credential rule before anything runs.
            opts = read_options(self.profile, db or "", sql, options)
            options = {k: v for k, v in opts.items() if k in ("partitionColumn", "lowerBound", "upperBound", "numPartitions")}
        elif options and options.get("single_connection"):
            options = {}
        tables = [t.strip().lower() for t in tables]
        for t in tables:
            if not _is_table(self.spark, self.resolve(t)):
                self.extract.mount(t, self.resolve(t))
        dbs = {t.partition(".")[0] for t in tables} | ({db.strip().lower()} if db else set())
        for d in dbs:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace(d)}`")
        text = sql
        for d in sorted(dbs, key=len, reverse=True):
            text = replace_names(text, rf"(?<![\w$.`]){re.escape(d)}\.", lambda _, d=d: f"{self.namespace(d)}.")
        previous = self.spark.catalog.currentDatabase()
        if db:
            self.spark.catalog.setCurrentDatabase(self.namespace(db))
        try:
            rows = self.spark.sql(f"SELECT * FROM {derived_table(text)}")
        finally:
            self.spark.catalog.setCurrentDatabase(previous)
        # The query runs once; a ranged read then leaves each task one range of the column.
        split = {k.lower().replace("_", ""): v for k, v in (options or {}).items() if v not in (None, "")}
        column, n = split.get("partitioncolumn"), int(split.get("numpartitions") or 1)
        return rows.repartitionByRange(n, column) if column and n > 1 else rows

    def write(self, df: DataFrame, table: str, mode: str | None, **options: Any) -> bool:
        target = self.resolve(table)
        jdbc = dict(options.get("jdbc") or {})
        if self.profile is not None:
            opts = write_options(self.profile, table, jdbc)
            jdbc = {"num_partitions": opts.get("numPartitions"), "batchsize": opts.get("batchsize")}
        writers = jdbc.get("num_partitions")
        out = df.repartition(int(writers)) if writers else df
        return write_table(out, target, mode=mode, keep_decimals=True, drop_table=bool(options.get("drop_table")))


def _refuse_args(args: dict[str, Any] | None) -> None:
    if args:
        raise ValueError("a database query takes no parameters; fill run-date variables into its text instead")


def quoted_name(*parts: str) -> str:
    """A table name for ``IDENTIFIER(:name)`` that names just this table, whatever characters it holds."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _is_table(spark: SparkSession, table: str) -> bool:
    """True when ``table`` exists in the session catalog as a table (not a view)."""
    db, _, name = table.partition(".")
    if not spark.catalog.tableExists(table):
        return False
    return any(t.name == name and t.tableType != "VIEW" for t in spark.catalog.listTables(db, name))


def engines_from_profiles(spark: SparkSession, profiles: dict[str, ConnectionProfile]) -> dict[str, Engine]:
    """Engines for live runs: ``hive`` is the session catalog, every profile with a URL a JDBC database."""
    engines: dict[str, Engine] = {"hive": WarehouseEngine(spark)}
    for name, profile in profiles.items():
        if profile.url:
            engines[name] = JdbcEngine(spark, profile)
    return engines
