"""Monthly-sharded table families, read from a database catalog listing.

A family ``T`` is a live table plus closed monthly shards ``T<yyyymm>``.  The
listing is the database's system view of tables (``db_name, table_name, ...``)
or the output of ``SHOW TABLES``; names come padded and in any case, so every
operator works on trimmed, lower-cased names.

All operators work on every family in every database in one pass: they are
joins and aggregations over the listing, never a per-table loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.dates import months_between_periods, period_start, previous_period, yyyymm
from stagehand.functions.names import clean_name, shard_family, shard_period

# Months whose two last digits name a real calendar month.
_REAL_MONTH = r"^[0-9]{4}(0[1-9]|1[0-2])$"


def catalog_objects(listing: DataFrame) -> DataFrame:
    """Listing rows with normalised ``db`` and ``name`` (one row per listed object).

    A live listing has no object ids or creation times; they are null.
    """
    for column, kind in (("tvm_id", "long"), ("created_at", "timestamp_ntz")):
        if column not in listing.columns:
            listing = listing.withColumn(column, F.lit(None).cast(kind))
    return listing.select(
        "tvm_id",
        clean_name("db_name").alias("db"),
        clean_name("table_name").alias("name"),
        "table_kind",
        "created_at",
    )


def object_counts(listing: DataFrame) -> DataFrame:
    """How often each normalised ``(db, name)`` is listed, with one of its ids.

    An object listed more than once is treated as missing by every lookup.
    """
    return (
        catalog_objects(listing)
        .groupBy("db", "name")
        .agg(F.count(F.lit(1)).alias("n_listed"), F.min("tvm_id").alias("tvm_id"))
    )


def shards(listing: DataFrame) -> DataFrame:
    """One row per distinct ``(db, shard)`` with family, period and first listing time."""
    objects = catalog_objects(listing)
    return (
        objects.where(shard_family(F.col("name")).isNotNull())
        .groupBy("db", F.col("name").alias("shard"))
        .agg(F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("n_listed"))
        .select(
            "db",
            "shard",
            shard_family(F.col("shard")).alias("family"),
            shard_period(F.col("shard")).alias("yyyymm"),
            "created_at",
            "n_listed",
        )
    )


def list_shards(listing: DataFrame) -> DataFrame:
    """Every monthly shard with its family and period, across all databases."""
    return shards(listing).select("db", "shard", "family", "yyyymm")


def latest_shard(listing: DataFrame) -> DataFrame:
    """Per family: greatest shard name (lower case, unqualified), its digits and shard count."""
    return (
        shards(listing)
        .groupBy("db", "family")
        .agg(F.max("shard").alias("latest_shard"), F.count(F.lit(1)).alias("n_shards"))
        .select("db", "family", "latest_shard", F.substr("latest_shard", F.length("latest_shard") - 5, F.lit(6)).alias("yyyymm"), "n_shards")
    )


def _with_live(families: DataFrame, listing: DataFrame) -> DataFrame:
    """Add ``has_live``: the family's own name is listed exactly once in its db."""
    live = object_counts(listing).select("db", F.col("name").alias("family"), "n_listed", F.col("tvm_id").alias("live_tvm_id"))
    return families.join(live, ["db", "family"], "left").withColumn(
        "has_live", F.coalesce(F.col("n_listed") == 1, F.lit(False))
    ).drop("n_listed")


def is_monthly_family(listing: DataFrame) -> DataFrame:
    """A proper monthly family has its live table listed once and at least two shards."""
    families = shards(listing).groupBy("db", "family").agg(F.count(F.lit(1)).alias("n_shards"))
    return _with_live(families, listing).select(
        "db", "family", "has_live", "n_shards", (F.col("has_live") & (F.col("n_shards") >= 2)).alias("is_monthly")
    )


def month_range(first: str, last: str) -> Column:
    """``array<string>`` of the ``yyyyMM`` months from ``first`` to ``last`` inclusive."""
    return F.transform(
        F.sequence(period_start(F.lit(first)), period_start(F.lit(last)), F.expr("interval 1 month")),
        lambda d: yyyymm(d),
    )


def resolve_shards(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Resolve ``(db, family, yyyymm)`` requests to the table that holds each month.

    Rules, in order: the shard ``family<yyyymm>`` if listed; else the live table
    ``family`` (not checked to exist) when the family's greatest shard is for
    the month before; else ``error = no_shards`` when the family has no shard at
    all, or ``missing_period`` otherwise.  Extra request columns are kept.
    """
    listed = shards(listing).select("db", "family", "yyyymm", F.lit(True).alias("_listed"))
    latest = latest_shard(listing).select("db", "family", F.col("yyyymm").alias("_latest"))
    resolved = requests.join(listed, ["db", "family", "yyyymm"], "left").join(latest, ["db", "family"], "left")
    table = (
        F.when(F.col("_listed"), F.concat("family", "yyyymm"))
        .when(F.col("_latest") == previous_period(F.col("yyyymm")), F.col("family"))
    )
    error = F.when(table.isNull(), F.when(F.col("_latest").isNull(), F.lit("no_shards")).otherwise(F.lit("missing_period")))
    return resolved.withColumn("table_name", table).withColumn("error", error).drop("_listed", "_latest")


def resolve_shard(listing: DataFrame, first: str = "202101", last: str = "202502") -> DataFrame:
    """Map every family and month in ``[first, last]`` to the table that holds it, or an error."""
    requests = (
        shards(listing)
        .select("db", "family")
        .distinct()
        .withColumn("yyyymm", F.explode(month_range(first, last)))
    )
    return resolve_shards(requests, listing).select("db", "family", "yyyymm", "table_name", "error")


def _real_month_shards(listing: DataFrame) -> DataFrame:
    return shards(listing).where(F.col("yyyymm").rlike(_REAL_MONTH))


def catalog_family_audit(listing: DataFrame, as_of: str = "202412") -> DataFrame:
    """Health of every family: live table, shard count, first/last month, gaps, staleness."""
    families = _real_month_shards(listing).groupBy("db", "family").agg(
        F.count(F.lit(1)).alias("n_shards"),
        F.min("yyyymm").alias("first_yyyymm"),
        F.max("yyyymm").alias("last_yyyymm"),
    )
    span = months_between_periods(F.col("first_yyyymm"), F.col("last_yyyymm")) + 1
    return _with_live(families, listing).select(
        "db",
        "family",
        "has_live",
        "n_shards",
        "first_yyyymm",
        "last_yyyymm",
        (span - F.col("n_shards")).cast("bigint").alias("n_missing"),
        months_between_periods(F.col("last_yyyymm"), F.lit(as_of)).cast("int").alias("months_behind"),
    )


def shard_month_gaps(listing: DataFrame) -> DataFrame:
    """Every month strictly inside a family's run of shards that has no shard."""
    real = _real_month_shards(listing)
    bounds = real.groupBy("db", "family").agg(F.min("yyyymm").alias("lo"), F.max("yyyymm").alias("hi"))
    months = bounds.select(
        "db",
        "family",
        F.explode(
            F.transform(
                F.sequence(period_start(F.col("lo")), period_start(F.col("hi")), F.expr("interval 1 month")),
                lambda d: yyyymm(d),
            )
        ).alias("yyyymm"),
    )
    return months.join(real.select("db", "family", "yyyymm"), ["db", "family", "yyyymm"], "left_anti")


def shard_name_anomalies(listing: DataFrame) -> DataFrame:
    """Names that look like monthly shards but cannot be read as one.

    ``bad_month``: six trailing digits whose last two are not 01-12;
    ``digit_count``: a trailing run of five or seven digits.
    """
    objects = catalog_objects(listing)
    digits = F.regexp_extract("name", r"([0-9]+)$", 1)
    reason = (
        F.when((F.length(digits) == 6) & ~F.substr(digits, F.lit(5), F.lit(2)).rlike("^(0[1-9]|1[0-2])$"), F.lit("bad_month"))
        .when(F.length(digits).isin(5, 7), F.lit("digit_count"))
    )
    return (
        objects.select("db", F.col("name").alias("table_name"), digits.alias("digits"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .distinct()
    )


def duplicate_catalog_entries(listing: DataFrame) -> DataFrame:
    """Objects listed more than once after trimming and case-folding, with their ids."""
    counts = object_counts(listing).where(F.col("n_listed") > 1).select("db", "name")
    return (
        catalog_objects(listing)
        .join(counts, ["db", "name"], "left_semi")
        .groupBy("db", F.col("name").alias("table_name"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("tvm_id")).alias("tvm_ids"))
    )


def table_exists(wanted: DataFrame, listing: DataFrame) -> DataFrame:
    """For each wanted ``db.table`` name, how often the catalog lists it; exists iff once.

    ``wanted`` has one column ``name``; it is trimmed and lower-cased here.
    """
    names = wanted.select(clean_name("name").alias("name")).where(F.col("name").contains(".")).distinct()
    dot = F.instr("name", ".")
    keyed = names.select(
        "name",
        F.upper(F.substr("name", F.lit(1), dot - 1)).alias("_db"),
        F.upper(F.substr("name", dot + 1)).alias("_table"),
    )
    listed = (
        listing.select(F.upper(F.trim("db_name")).alias("_db"), F.upper(F.trim("table_name")).alias("_table"))
        .groupBy("_db", "_table")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return keyed.join(listed, ["_db", "_table"], "left").select("name", n.alias("n_matches"), (n == 1).alias("exists"))


def column_lists(columns: DataFrame) -> DataFrame:
    """Per ``tvm_id``: its column names (trimmed, upper-cased) in ``column_id`` order."""
    return (
        columns.dropDuplicates(["tvm_id", "column_id"])
        .groupBy("tvm_id")
        .agg(F.array_sort(F.collect_list(F.struct("column_id", F.upper(F.trim("column_name")).alias("c")))).alias("_cols"))
        .select("tvm_id", F.transform("_cols", lambda s: s["c"]).alias("columns"))
    )


def shard_schema_drift(listing: DataFrame, columns: DataFrame) -> DataFrame:
    """Shards whose columns differ from their live table's (added, missing or reordered).

    Compared only when the family's live table and the shard are each listed
    exactly once in the same database.
    """
    counts = object_counts(listing)
    single = shards(listing).where(F.col("n_listed") == 1).select("db", "shard", "family")
    single = single.join(
        counts.where(F.col("n_listed") == 1).select("db", F.col("name").alias("shard"), F.col("tvm_id").alias("shard_tvm_id")),
        ["db", "shard"],
    )
    live = counts.where(F.col("n_listed") == 1).select("db", F.col("name").alias("family"), F.col("tvm_id").alias("live_tvm_id"))
    pairs = single.join(live, ["db", "family"])
    cols = column_lists(columns)
    empty = F.array().cast("array<string>")
    joined = pairs.join(
        cols.select(F.col("tvm_id").alias("shard_tvm_id"), F.col("columns").alias("s_cols")), "shard_tvm_id", "left"
    ).join(cols.select(F.col("tvm_id").alias("live_tvm_id"), F.col("columns").alias("l_cols")), "live_tvm_id", "left")
    s_cols = F.coalesce("s_cols", empty)
    l_cols = F.coalesce("l_cols", empty)
    shared_in_shard = F.filter(s_cols, lambda c: F.array_contains(l_cols, c))
    shared_in_live = F.filter(l_cols, lambda c: F.array_contains(s_cols, c))
    out = joined.select(
        "db",
        "shard",
        F.col("family").alias("live_table"),
        F.array_sort(F.array_except(s_cols, l_cols)).alias("extra"),
        F.array_sort(F.array_except(l_cols, s_cols)).alias("missing"),
        (shared_in_shard != shared_in_live).alias("order_differs"),
    )
    return out.where((F.size("extra") > 0) | (F.size("missing") > 0) | F.col("order_differs"))


def catalog_extract_reconciliation(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Tables the catalog lists against tables an extract holds rows for.

    One row per (db, table) seen in either, names trimmed and lower-cased:
    ``n_listed`` catalog rows, ``n_rows`` extract rows, and ``status`` of
    ``both``, ``listed_only`` (no rows extracted) or ``extract_only`` (rows for
    a table the catalog does not list).
    """
    listed = catalog_objects(listing).groupBy("db", F.col("name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("n_listed")
    )
    extracted = ledger.groupBy(clean_name("db_name").alias("db"), clean_name("table_name").alias("table_name")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    joined = listed.join(extracted, ["db", "table_name"], "full_outer")
    status = (
        F.when(F.col("n_listed").isNotNull() & F.col("n_rows").isNotNull(), F.lit("both"))
        .when(F.col("n_listed").isNotNull(), F.lit("listed_only"))
        .otherwise(F.lit("extract_only"))
    )
    return joined.select(
        "db",
        "table_name",
        F.coalesce("n_listed", F.lit(0)).alias("n_listed"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        status.alias("status"),
    )
