"""Writing warehouse tables in the Spark session catalog.

``write_table`` gives every save mode one meaning whether or not the target
exists, and guards against the two ways a table write can silently lose data:

* overwriting (or dropping) a table that the written DataFrame itself reads;
* overwriting a partitioned table without dynamic partition overwrite, which
  wipes partitions absent from the new data.

``overwrite`` keeps the table definition; ``drop_table`` is how a definition
changes.  New tables are created with ``saveAsTable``; existing ones are
written with ``insertInto`` after aligning columns by name.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.coerce import hive_compatible

SAVE_MODES = ("append", "overwrite", "ignore", "error")


class SelfOverwriteError(ValueError):
    """The write would overwrite or drop a table that its own input reads."""


class TableExistsError(ValueError):
    """Mode ``error`` and the target table already exists."""


class SchemaMismatchError(ValueError):
    """The data does not fit the existing table definition."""


def validate_mode(mode: str | None) -> str:
    """A save mode trimmed and lower-cased; ``None`` means ``error``."""
    m = "error" if mode is None else str(mode).strip().lower()
    if m == "errorifexists":
        m = "error"
    if m not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; expected one of {', '.join(SAVE_MODES)}")
    return m


def _partition_list(partition_by: str | Sequence[str] | None) -> list[str]:
    if partition_by is None:
        return []
    if isinstance(partition_by, str):
        return [partition_by]
    return list(partition_by)


def table_location(spark: SparkSession, table: str) -> str | None:
    """Storage location of a catalog table, or None for views and unknown tables."""
    if not spark.catalog.tableExists(table):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def default_location(spark: SparkSession, table: str) -> str:
    """Where the catalog would keep ``table``: its database's location plus the table name."""
    db, _, name = table.rpartition(".")
    location = spark.catalog.getDatabase(db or spark.catalog.currentDatabase()).locationUri
    return location.rstrip("/") + "/" + name.strip("`").lower()


def reads_table(df: DataFrame, table: str) -> bool:
    """True when ``df`` reads any file of ``table`` (directly or through views).

    Uses the file listing Spark already holds for planning the scan, so no
    data is read.
    """
    location = table_location(df.sparkSession, table)
    if not location:
        return False
    prefix = _normal_path(location).rstrip("/") + "/"
    return any(_normal_path(f).startswith(prefix) for f in df.inputFiles())


def _normal_path(path: str) -> str:
    """One spelling per local path (``file:/x``, ``file:///x`` and ``/x`` are the same file)."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str | None):
    """Set a session setting for the duration of a block (no-op for ``None``)."""
    if value is None:
        yield
        return
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def dynamic_partition_overwrite(spark: SparkSession):
    """Overwrite only the partitions present in the data, for the duration of a write.

    Only the session setting is honoured by ``insertInto``; a writer option
    is silently ignored and would wipe every other partition.
    """
    return _session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic")


def _aligned(df: DataFrame, spark: SparkSession, table: str) -> DataFrame:
    target = spark.table(table).schema
    have = {f.name.lower(): f for f in df.schema.fields}
    want = [f.name.lower() for f in target.fields]
    if sorted(have) != sorted(want):
        raise SchemaMismatchError(f"columns {sorted(have)} do not match table {table} columns {sorted(want)}")
    for f in target.fields:
        if have[f.name.lower()].dataType.simpleString() != f.dataType.simpleString():
            raise SchemaMismatchError(
                f"column {f.name} is {have[f.name.lower()].dataType.simpleString()} but table {table} has {f.dataType.simpleString()}"
            )
    return df.select(*[f"`{f.name}`" for f in target.fields])


def write_table(
    df: DataFrame,
    table: str,
    mode: str | None = "error",
    table_format: str = "parquet",
    partition_by: str | Sequence[str] | None = None,
    num_partitions: int | None = None,
    drop_table: bool = False,
    hive_version: str | None = None,
    keep_decimals: bool = False,
    legacy_decimals: bool = False,
    rebalance: bool = True,
) -> bool:
    """Write ``df`` to warehouse table ``table``; False if mode ``ignore`` found the table and wrote nothing.

    * ``mode``: ``append``, ``overwrite``, ``ignore`` or ``error`` (default).
    * ``table_format``: storage format; Parquet output is made readable for
      Hive readers (decimals to double; dates to text for Hive < 1.2.0).
    * ``partition_by``: column name(s); an overwrite then replaces only the
      partitions present in ``df``, also of a table that the catalog has forgotten.
      Partitions that ``df`` has no rows for are emptied with :func:`clear_partitions`.
    * ``num_partitions``: most writing tasks, and so files, of each partition
      folder, or of the whole table without partitions.  Rows are spread evenly,
      so one large month does not land in a single task.
    * ``drop_table``: drop and recreate the table, to change its definition.
    * ``keep_decimals``: write decimals as they are instead of as doubles;
      ``legacy_decimals`` also keeps them exact but in the older Parquet
      encoding that old Hive readers understand.
    * ``rebalance``: False saves a shuffle where the rows of each partition already lie
      together, as in a read of a table with the same partitions.
    """
    spark = df.sparkSession
    mode = validate_mode(mode)
    parts = _partition_list(partition_by)
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.rsplit('.', 1)[0]}")
    out = hive_compatible(df, table_format, hive_version, keep_decimals or legacy_decimals)
    if drop_table or (mode == "overwrite" and not parts):
        exists = spark.catalog.tableExists(table)
    else:
        exists = find_table(out, table, table_format or "parquet", parts)
    if exists and (drop_table or mode == "overwrite") and reads_table(out, table):
        raise SelfOverwriteError(f"refusing to overwrite or drop {table}: the data being written reads it")
    if exists and drop_table:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        exists = False
    if num_partitions and parts:
        # Each partition folder is written by up to this many tasks of its own.
        out = out.withColumn("_writer", F.monotonically_increasing_id() % int(num_partitions)).repartition(*parts, "_writer").drop("_writer")
    elif num_partitions:
        out = out.repartition(int(num_partitions))
    elif parts and rebalance:
        # Rows of a partition meet in few tasks, so the number of files follows the data; large partitions are split.
        out = out.hint("rebalance", *parts)
    with _session_setting(spark, "spark.sql.parquet.writeLegacyFormat", "true" if legacy_decimals else None):
        return _write(out, spark, table, mode, table_format, parts, exists)


def find_table(df: DataFrame, table: str, table_format: str = "parquet", partition_by: str | Sequence[str] | None = None) -> bool:
    """Whether ``table`` exists, listing it in the catalog again if only its files are left.

    A catalog that lives in memory forgets its tables between sessions; their files
    stay.  ``df`` has the columns that the table is expected to have.  Only an overwrite
    of a whole table and ``drop_table`` may replace such files.
    """
    spark, parts = df.sparkSession, _partition_list(partition_by)
    if spark.catalog.tableExists(table):
        return True
    location = default_location(spark, table)
    try:
        stored = spark.read.format(table_format).load(location).schema
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise
    # Only these formats keep the types of their columns; those of partition columns are guessed from folder names.
    own = [f for f in (stored if table_format in ("parquet", "orc") else df.schema).fields if f.name not in parts]
    fields = own + [df.schema[p] for p in parts]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    by = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in parts)})" if parts else ""
    spark.sql(f"CREATE TABLE {table} ({columns}) USING {table_format} {by} LOCATION '{location}'")
    if parts:
        spark.catalog.recoverPartitions(table)
    return True


def clear_partitions(table: str, stale: DataFrame) -> None:
    """Empty those partitions of ``table`` whose values are rows of ``stale``, which has the partition columns."""
    spark, parts = stale.sparkSession, stale.columns
    held = spark.table(table)
    found = held.join(stale, parts, "left_semi").select(*parts).distinct().collect()
    if not found:
        return
    view = f"_stagehand_no_rows_{uuid.uuid4().hex}"
    spark.createDataFrame([], held.drop(*parts).schema).createOrReplaceTempView(view)
    try:
        for row in found:
            values = ", ".join(f"`{p}` = {_literal(row[p])}" for p in parts)
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({values}) SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def _literal(value: object) -> str:
    """A partition value as SQL."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _write(out: DataFrame, spark: SparkSession, table: str, mode: str, table_format: str, parts: list[str], exists: bool) -> bool:
    if not exists:
        # Created at an explicit location, so that an overwrite also replaces the
        # files of a table that the catalog has forgotten, partitions included.
        writer = out.write.format(table_format or "parquet").mode("overwrite").option("path", default_location(spark, table))
        if parts:
            writer = writer.partitionBy(*parts)
        with _session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "static"):
            writer.saveAsTable(table)
        return True
    if mode == "error":
        raise TableExistsError(f"table {table} already exists")
    if mode == "ignore":
        return False
    aligned = _aligned(out, spark, table)
    if mode == "overwrite":
        with dynamic_partition_overwrite(spark):
            aligned.write.insertInto(table, overwrite=True)
    else:
        aligned.write.insertInto(table, overwrite=False)
    return True


def publish_view(spark: SparkSession, table: str, view: str) -> str:
    """Create or replace persistent view ``view`` showing all of ``table``.

    The view reads the table at query time, so later appends show through it.
    A persistent view cannot stand on a temporary view; Spark refuses that.
    """
    if not spark.catalog.tableExists(table):
        raise ValueError(f"table {table} does not exist")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {table}")
    return view
