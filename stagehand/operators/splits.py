"""How a ranged parallel JDBC read splits a table.

Spark's JDBC source cuts the key range ``[lower, upper)`` into ``n`` strides of
``floor(upper / n) - floor(lower / n)`` and sends one range per task; the
first range also takes keys below the first cut and null keys, the last range
takes everything above the last cut.  Fixed bounds that do not match the data
put nearly every row in one task.  This operator counts the rows each task
would read, computed with one aggregation over the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stride(lower: int, upper: int, n: int) -> int:
    """Width of one range, as Spark's JDBC source computes it."""
    return upper // n - lower // n


def range_split_counts(df: DataFrame, column: str, lower: int, upper: int, n: int) -> DataFrame:
    """Rows per read partition for a ranged read on ``column``; counts add up to all rows."""
    if n < 2:
        raise ValueError("a ranged read needs at least two partitions")
    s = stride(lower, upper, n)
    if s <= 0:
        raise ValueError("bounds are too close for the number of partitions")
    c = F.col(column)
    lowest, width = F.lit(lower).cast("bigint"), F.lit(s).cast("bigint")
    index = (
        F.when(c.isNull() | (c < lowest + width), F.lit(1))
        .otherwise(F.least(F.call_function("div", c - lowest, width) + 1, F.lit(n)))
        .cast("int")
    )
    counts = df.groupBy(index.alias("partition")).agg(F.count(F.lit(1)).alias("n_rows"))
    spark = df.sparkSession
    parts = spark.range(1, n + 1).select(F.col("id").cast("int").alias("partition"))

    def cut(i):
        return lowest + (i - 1) * width

    return parts.join(counts, "partition", "left").select(
        "partition",
        F.when(F.col("partition") > 1, cut(F.col("partition"))).cast("bigint").alias("lower"),
        F.when(F.col("partition") < n, cut(F.col("partition") + 1)).cast("bigint").alias("upper"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def balanced_ranges(df: DataFrame, column: str, n: int, keys: tuple[str, ...] = ("db_name", "table_name")) -> DataFrame:
    """Per table, at most ``n`` ranges of ``column`` that hold about equally many rows.

    Ranges are ``lower <= column < upper``; nulls are in the first, and none is
    empty.  The cuts are approximate quantiles of the column, found in one pass with
    small sketches; the rows of each range are then counted exactly.  Only a
    value that repeats very often can make its range much larger than the others.
    """
    if n < 2:
        raise ValueError("a parallel read needs at least two partitions")
    c = F.col(column).cast("bigint")
    shares = F.array(*(F.lit(i / n) for i in range(1, n)))
    found = df.groupBy(*keys).agg(
        F.percentile_approx(c, shares, F.lit(max(10_000, 50 * n))).alias("_q"), F.min(c).alias("_least"), F.count_if(c.isNull()).alias("_nulls")
    )
    # A cut at the least value would leave the first range empty, unless nulls are in it.
    cuts = F.array_sort(F.array_distinct(F.coalesce("_q", F.array().cast("array<bigint>"))))
    cuts = F.filter(cuts, lambda q: (q > F.col("_least")) | (F.col("_nulls") > 0))
    cuts = found.select(*(F.col(k).alias(f"_{k}") for k in keys), cuts.alias("_cuts"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    below = F.when(c.isNull(), 0).otherwise(F.size(F.filter("_cuts", lambda q: q <= c)))
    counts = df.join(cuts, same).groupBy(*keys, "_cuts", below.alias("_below")).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.select(
        *keys, (F.col("_below") + 1).alias("part"), F.get("_cuts", F.col("_below") - 1).alias("lower"), F.get("_cuts", F.col("_below")).alias("upper"), "n_rows"
    )


def range_cuts(df: DataFrame, column: str, n: int) -> list[int]:
    """At most ``n - 1`` values of ``column`` that part the rows of one table about evenly.

    ``df`` may be an earlier copy of a database table; a read cut at these values covers
    every row of the table as it is now.
    """
    ranges = balanced_ranges(df.withColumn("_table", F.lit(0)), column, n, keys=("_table",))
    return sorted(r["upper"] for r in ranges.where("upper is not null").select("upper").collect())
