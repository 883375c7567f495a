"""Job step definitions: current versions, validation, JDBC options and addresses.

A job is an ordered list of steps; each step reads with one SQL query from a
source engine and writes the result to a destination engine.  Step rows are
versioned (the highest ``version`` per ``step_id`` is current) and their text
is dirty, so engines, types and modes are compared trimmed and lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.functions.names import clean_name
from stagehand.functions.sql_text import tables_in
from stagehand.functions.variables import unknown_names

SAVE_MODES = ("append", "overwrite", "ignore", "error")
TABLE_TYPES = ("M", "X")


def current_steps(steps: DataFrame) -> DataFrame:
    """The highest version of every step (copies of a row count once)."""
    latest = Window.partitionBy("step_id").orderBy(F.col("version").desc())
    return steps.withColumn("_v", F.row_number().over(latest)).where(F.col("_v") == 1).drop("_v")


def known_engines(connections: DataFrame) -> DataFrame:
    """Connection profiles keyed by a clean engine name.

    The profile table holds one row per engine and does not grow with the
    data, so joins against it are broadcast.
    """
    return F.broadcast(connections.withColumn("engine", clean_name("engine")))


def _var_names(variables: Column) -> Column:
    """Variable definitions as array<struct<name, value>> with an empty value, for matching."""
    return F.transform(
        F.coalesce(variables, F.array().cast("array<struct<name:string,func:string,trace_num:int,fmt:string>>")),
        lambda v: F.struct(v["name"].alias("name"), F.lit("").alias("value")),
    )


def validate_steps(steps: DataFrame, connections: DataFrame) -> DataFrame:
    """Check each current step before any run; ``reasons`` is empty for a valid step.

    Reasons: ``unknown_engine``, ``unknown_type``, ``no_sql``, ``bad_mode``,
    ``over_cap`` and ``unknown_variable``.
    """
    engines = known_engines(connections)
    src = engines.select(
        F.col("engine").alias("_src_engine"), F.col("reader.num_partitions").alias("_src_cap")
    )
    dst = engines.select(
        F.col("engine").alias("_dst_engine"), F.col("writer.num_partitions").alias("_dst_cap")
    )
    cur = (
        current_steps(steps)
        .withColumn("_se", clean_name("src_engine"))
        .withColumn("_de", clean_name("dst_engine"))
        .join(src, F.col("_se") == F.col("_src_engine"), "left")
        .join(dst, F.col("_de") == F.col("_dst_engine"), "left")
    )
    src_type = F.upper(F.trim(F.coalesce(F.col("src_type"), F.lit("X"))))
    mode = clean_name(F.coalesce(F.col("dst_mode"), F.lit("error")))

    def over(requested: Column, cap: Column) -> Column:
        return F.coalesce((requested > 0) & (cap > 0) & (requested > cap), F.lit(False))

    src_names = _var_names(F.col("src_vars"))
    dst_names = _var_names(F.col("dst_vars"))
    unknown = F.concat(
        unknown_names(F.col("src_sql"), src_names),
        unknown_names(F.col("src_table"), src_names),
        unknown_names(F.col("dst_table"), dst_names),
    )
    checks = [
        (F.col("_src_engine").isNull() | (F.col("dst_engine").isNotNull() & F.col("_dst_engine").isNull()), "unknown_engine"),
        (~src_type.isin(*TABLE_TYPES), "unknown_type"),
        (F.col("src_sql").isNull() | ~F.col("src_sql").rlike(r"\S"), "no_sql"),
        (~mode.isin(*SAVE_MODES), "bad_mode"),
        (over(F.col("src_jdbc.num_partitions"), F.col("_src_cap")) | over(F.col("dst_jdbc.num_partitions"), F.col("_dst_cap")), "over_cap"),
        (F.size(unknown) > 0, "unknown_variable"),
    ]
    reasons = F.array_sort(F.array_distinct(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda r: r.isNotNull()
    )))
    return cur.select("step_id", "job_name", (F.size(reasons) == 0).alias("valid"), reasons.alias("reasons"))


def _blank_to_null(c: Column) -> Column:
    return F.when(F.trim(c.cast("string")) != "", c)


def effective_jdbc_options(steps: DataFrame, connections: DataFrame) -> DataFrame:
    """The JDBC read and write options each current step side will use.

    Step settings override the engine's defaults field by field (a null or
    empty field takes the default).  A step asking for more connections than
    its engine allows gets ``error = over_cap``.  Bounds are dropped when no
    partition column is set, since Spark rejects bounds without one.
    """
    engines = known_engines(connections).where(F.col("url").isNotNull())
    cur = current_steps(steps)
    reader = cur.join(engines, clean_name(cur["src_engine"]) == engines["engine"])
    writer = cur.join(engines, clean_name(cur["dst_engine"]) == engines["engine"])

    def pick(step_field: Column, default_field: Column) -> Column:
        return F.coalesce(_blank_to_null(step_field), default_field)

    def cap_error(step_n: Column, default_n: Column) -> Column:
        return F.when((step_n > 0) & (default_n > 0) & (step_n > default_n), F.lit("over_cap"))

    part_col = pick(F.col("src_jdbc.partition_column"), F.col("reader.partition_column"))
    has_col = part_col.isNotNull() & (part_col != "")
    read_rows = reader.select(
        "step_id",
        F.lit("reader").alias("side"),
        pick(F.col("src_jdbc.num_partitions"), F.col("reader.num_partitions")).cast("int").alias("num_partitions"),
        part_col.alias("partition_column"),
        F.when(has_col, pick(F.col("src_jdbc.lower_bound"), F.col("reader.lower_bound"))).cast("bigint").alias("lower_bound"),
        F.when(has_col, pick(F.col("src_jdbc.upper_bound"), F.col("reader.upper_bound"))).cast("bigint").alias("upper_bound"),
        pick(F.col("src_jdbc.fetchsize"), F.col("reader.fetchsize")).cast("int").alias("fetchsize"),
        F.lit(None).cast("int").alias("batchsize"),
        cap_error(F.col("src_jdbc.num_partitions"), F.col("reader.num_partitions")).alias("error"),
    )
    write_rows = writer.select(
        "step_id",
        F.lit("writer").alias("side"),
        pick(F.col("dst_jdbc.num_partitions"), F.col("writer.num_partitions")).cast("int").alias("num_partitions"),
        F.lit(None).cast("string").alias("partition_column"),
        F.lit(None).cast("bigint").alias("lower_bound"),
        F.lit(None).cast("bigint").alias("upper_bound"),
        F.lit(None).cast("int").alias("fetchsize"),
        pick(F.col("dst_jdbc.batchsize"), F.col("writer.batchsize")).cast("int").alias("batchsize"),
        cap_error(F.col("dst_jdbc.num_partitions"), F.col("writer.num_partitions")).alias("error"),
    )
    return read_rows.unionByName(write_rows)


def jdbc_url_column(engine: Column, url: Column, db: Column, tmode: Column, charset: Column) -> Column:
    """The JDBC address of a database for an engine profile, on one line.

    PostgreSQL profiles name the database in the path; Teradata takes it as a
    ``DATABASE=`` parameter with transaction mode and client character set.
    """
    teradata = F.concat(
        F.lit("jdbc:"), url, F.lit("/DATABASE="), db,
        F.lit(",TMODE="), F.coalesce(tmode, F.lit("ANSI")),
        F.lit(",CLIENT_CHARSET="), F.coalesce(charset, F.lit("UTF8")),
        F.lit(",COLUMN_NAME=ON,MAYBENULL=ON"),
    )
    return F.when(engine == "teradata", teradata).otherwise(F.concat(F.lit("jdbc:"), url, F.lit("/"), db))


def jdbc_connection_urls(steps: DataFrame, connections: DataFrame) -> DataFrame:
    """The connection address, driver and credential use of every current step side."""
    engines = known_engines(connections).where(F.col("url").isNotNull())
    cur = current_steps(steps)
    sides = cur.select(
        "step_id",
        F.explode(
            F.array(
                F.struct(F.lit("source").alias("side"), F.col("src_engine").alias("engine"), F.col("src_table").alias("tbl")),
                F.struct(F.lit("destination").alias("side"), F.col("dst_engine").alias("engine"), F.col("dst_table").alias("tbl")),
            )
        ).alias("s"),
    ).select("step_id", "s.side", clean_name(F.col("s.engine")).alias("engine"), F.col("s.tbl").alias("tbl"))
    dot = F.instr("tbl", ".")
    db = F.when(dot > 0, F.substr(F.col("tbl"), F.lit(1), dot - 1)).otherwise(F.col("tbl"))
    joined = sides.join(engines, "engine")
    creds = F.coalesce((F.length("user_name") > 0) & (F.length("password") > 0), F.lit(False))
    return joined.select(
        "step_id",
        "side",
        jdbc_url_column(F.col("engine"), F.col("url"), db, F.col("tmode"), F.col("client_charset")).alias("url"),
        "driver",
        creds.alias("with_credentials"),
    )


def overwritten_step_results(steps: DataFrame) -> DataFrame:
    """Steps whose result a later step of their job erases before any step has read it.

    An overwrite erases its target, except that on the warehouse one with partitions
    keeps the others; dropping a warehouse table always erases it.
    """
    hive, mode = clean_name("dst_engine") == "hive", F.coalesce(clean_name("dst_mode"), F.lit("error"))
    by_month = hive & (F.coalesce(F.size("dst_partition_by"), F.lit(0)) > 0)
    current = current_steps(steps).select(
        "step_id", "job_name", "step_no",
        clean_name("src_engine").alias("src_engine"), clean_name("src_table").alias("src_table"),
        clean_name("dst_engine").alias("target_engine"), clean_name("dst_table").alias("target_table"),
        ((hive & F.coalesce("dst_drop_table", F.lit(False))) | ((mode == "overwrite") & ~by_month)).alias("erases"),
    )
    target = ["job_name", "target_engine", "target_table"]
    results = current.select("step_id", *target, "step_no")
    erasing = current.where("erases").select(*target, F.col("step_no").alias("erased_at"), F.col("step_id").alias("eraser"))
    first = results.join(erasing, target).where("erased_at > step_no").groupBy("step_id", *target, "step_no").agg(
        F.min(F.struct("erased_at", "eraser")).alias("by")
    )
    readers = current.select("job_name", F.col("src_engine").alias("target_engine"), F.col("src_table").alias("target_table"), F.col("step_no").alias("read_at"))
    read = first.join(readers, target).where("read_at > step_no and read_at <= by.erased_at").select("step_id")
    return first.join(read, "step_id", "left_anti").select("step_id", *target, F.col("by.eraser").alias("erased_by"))


def step_sql_table_refs(rendered: DataFrame, listing: DataFrame) -> DataFrame:
    """Per run and step, each table its SQL reads and whether the catalog lists it exactly once.

    ``rendered`` has the texts of each run's steps.  A table without a database belongs
    to that of the step's source table.
    """
    texts = rendered.where("src_sql is not null").withColumn("t", F.explode(tables_in(F.col("src_sql"))))
    db = F.coalesce("t.db", F.lower(F.trim(F.substring_index("src_table", ".", 1))))
    refs = texts.select("run_id", "step_id", F.concat_ws(".", db, "t.name").alias("table_ref")).distinct()
    listed = listing.groupBy(F.concat_ws(".", clean_name("db_name"), clean_name("table_name")).alias("table_ref")).agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    return refs.join(listed, "table_ref", "left").select("run_id", "step_id", "table_ref", n.alias("n_matches"), (n == 1).alias("listed"))
