"""Checks of loaded warehouse rows against the source extract, and of rows against their target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.names import clean_name, shard_family, shard_period
from stagehand.operators.ledger import EXACT_TOTAL

MONTH = ["db_name", "family", "yyyymm"]
ROW = ["entry_id", *MONTH, "account_id", "amount", "txn_day", "status"]
TEXT_COLUMNS = ["status", "currency", "memo"]
#: Characters of a Teradata text column whose type is not set.
TERADATA_TEXT = 255


def shard_rows(ledger: DataFrame) -> DataFrame:
    """The rows of monthly shards, with the family and month of their table."""
    table = F.col("table_name")
    return ledger.withColumn("family", shard_family(table)).withColumn("yyyymm", shard_period(table)).where("yyyymm is not null")


def shard_row_reconciliation(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per shard: rows and exact totals in the source and in the warehouse, and whether both are equal."""

    def totals(rows: DataFrame, side: str) -> DataFrame:
        total = F.sum("amount").cast(EXACT_TOTAL).alias(f"{side}_total")
        return rows.groupBy(*MONTH).agg(F.count(F.lit(1)).alias(f"n_{side}"), total)

    both = totals(shard_rows(ledger), "source").join(totals(loaded, "loaded"), MONTH, "left").fillna(0, ["n_loaded"])
    same = (F.col("n_source") == F.col("n_loaded")) & F.col("source_total").eqNullSafe(F.col("loaded_total"))
    return both.select(*MONTH, "n_source", "n_loaded", "source_total", "loaded_total", same.alias("matches"))


def loaded_row_diff(ledger: DataFrame, loaded: DataFrame) -> DataFrame:
    """Distinct rows that the source shards and the warehouse hold a different number of times.

    Only months with source rows are compared; nulls are equal to each other.
    """
    source = shard_rows(ledger)
    compared = loaded.join(source.select(*MONTH).distinct(), MONTH, "left_semi")
    sides = source.select(*ROW, F.lit(1).alias("s"), F.lit(0).alias("l")).unionByName(
        compared.select(*ROW, F.lit(0).alias("s"), F.lit(1).alias("l"))
    )
    return sides.groupBy(*ROW).agg(F.sum("s").alias("n_source"), F.sum("l").alias("n_loaded")).where("n_source != n_loaded")


def month_fingerprints(rows: DataFrame) -> DataFrame:
    """Per (db, family, month): the number of rows and sums of two hashes of them, in no particular order.

    Two months have the same fingerprint when they hold the same rows equally often;
    that others share one is as good as impossible.  Each task sends on one row a month.
    """
    values = [c for c in ROW if c not in MONTH]
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in values))  # hashes pass over nulls

    def sums(seed: int) -> list[Column]:
        h = F.xxhash64(F.lit(seed), nulls, *values)
        # Halves of the hash add up without an overflow for two billion rows a month.
        return [F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF))), F.sum(F.shiftrightunsigned(h, 32))]

    return rows.groupBy(*MONTH).agg(F.count(F.lit(1)).alias("n_rows"), F.array(*sums(1), *sums(2)).alias("sums"))


def changed_months(source: DataFrame, loaded: DataFrame) -> DataFrame:
    """How each month stands, from the fingerprints of the source now and of what was loaded.

    ``change`` is never_loaded, not_in_source, changed or unchanged.
    """
    both = source.withColumn("s", F.struct("n_rows", "sums")).select(*MONTH, "s").join(
        loaded.withColumn("l", F.struct("n_rows", "sums")).select(*MONTH, "l"), MONTH, "full"
    )
    change = F.when(F.col("l").isNull(), "never_loaded").when(F.col("s").isNull(), "not_in_source").when(F.col("s") == F.col("l"), "unchanged")
    return both.select(*MONTH, change.otherwise("changed").alias("change"))


def text_widths(connections: DataFrame, column_types: DataFrame) -> DataFrame:
    """(engine, column_name, max_width) of the text columns that have a largest width on a database engine."""
    width = F.regexp_extract(F.upper(F.trim("column_type")), r"^(?:VAR)?CHAR\s*\(\s*([0-9]+)\s*\)$", 1)
    set_types = column_types.groupBy(clean_name("engine").alias("engine"), clean_name("column_name").alias("column_name")).agg(
        F.min(F.when(width != "", width.cast("int"))).alias("width"), F.lit(True).alias("is_set")
    )
    engines = connections.where("url is not null").select(clean_name("engine").alias("engine")).distinct()
    columns = engines.withColumn("column_name", F.explode(F.array(*map(F.lit, TEXT_COLUMNS))))
    known = F.when(F.col("is_set"), F.col("width")).when(F.col("engine") == "teradata", TERADATA_TEXT)
    return columns.join(set_types, ["engine", "column_name"], "left").select("engine", "column_name", known.alias("max_width")).where("max_width is not null")


def text_width_overflow(ledger: DataFrame, connections: DataFrame, column_types: DataFrame) -> DataFrame:
    """Per engine, source table and text column: values with more characters than the target column takes.

    Rows are first counted by length, so each is read once however many engines there are.
    """
    lengths = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.length(c).alias("n")) for c in TEXT_COLUMNS)))
    counts = ledger.select("db_name", "table_name", lengths.alias("v")).select("db_name", "table_name", "v.*").where("n is not null")
    counts = counts.groupBy("db_name", "table_name", "column_name", "n").count()
    long = counts.join(text_widths(connections, column_types), "column_name").where("n > max_width")
    return long.groupBy("engine", "db_name", "table_name", "column_name", "max_width").agg(
        F.max("n").cast("long").alias("longest"), F.sum("count").alias("n_too_long")
    )
