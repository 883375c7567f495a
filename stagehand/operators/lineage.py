"""Data dependencies between job steps.

Step B depends on step A when B reads the table A writes.  Both operators
iterate to a fixed point with joins: each round extends what is known by one
hop, and the loop stops when a round adds nothing.  Only the number of new
rows comes back to the driver each round, and each round's result is stored
once in the shared checkpoint folder, so deep chains keep a short plan.

Dependencies are aggregated per table rather than expanded into step pairs:
a table written by many steps and read by many others costs one row per
step, not one per (writer, reader) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.names import clean_name
from stagehand.operators.steps import current_steps
from stagehand.session import cut_lineage


def step_dependency_order(steps: DataFrame) -> DataFrame:
    """Dependency level of every current step; null on or downstream of a cycle.

    ``level`` is 0 without dependencies, else 1 + the greatest level of the
    steps whose output it reads.  ``n_upstream`` counts those steps.
    """
    cur = current_steps(steps).select(
        "step_id", clean_name("src_table").alias("src"), clean_name("dst_table").alias("dst")
    )
    writers = cur.where(F.col("dst").isNotNull()).select(F.col("dst").alias("src"), F.col("step_id").alias("writer"))
    writer_counts = writers.groupBy("src").agg(F.count(F.lit(1)).alias("_writers"))
    # A step that writes the table it reads does not depend on itself.
    base = cur.join(writer_counts, "src", "left").select(
        "step_id",
        "src",
        "dst",
        (F.coalesce(F.col("_writers"), F.lit(0)) - F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).alias("n_upstream"),
    )
    base = cut_lineage(base)
    levels = base.where(F.col("n_upstream") == 0).select("step_id", F.lit(0).alias("level"))
    known = levels.count()
    while True:
        pending = base.join(levels, "step_id", "left_anti")
        # Per table: how many of its writers have a level, and the greatest.
        table_state = (
            writers.join(levels.withColumnRenamed("step_id", "writer"), "writer")
            .groupBy("src")
            .agg(F.count(F.lit(1)).alias("_assigned"), F.max("level").alias("_max"))
        )
        ready = pending.join(table_state, "src").where(F.col("_assigned") == F.col("n_upstream")).select(
            "step_id", (F.col("_max") + 1).alias("level")
        )
        levels = cut_lineage(levels.unionByName(ready))
        total = levels.count()
        if total == known:
            break
        known = total
    return base.join(levels, "step_id", "left").select(
        "step_id", F.col("level").cast("int"), F.col("n_upstream").cast("int")
    )


def table_lineage_closure(steps: DataFrame) -> DataFrame:
    """For every written table, each table it derives from and the fewest steps between."""
    edges = (
        current_steps(steps)
        .select(clean_name("src_table").alias("upstream"), clean_name("dst_table").alias("table_name"))
        .where(F.col("upstream").isNotNull() & F.col("table_name").isNotNull())
        .distinct()
    )
    edges = cut_lineage(edges)
    found = _extend(edges.select("table_name", "upstream", F.lit(1).alias("hops")), edges)
    return found.select("table_name", F.col("upstream").alias("upstream_table"), F.col("hops").cast("int"))


def _extend(found: DataFrame, edges: DataFrame) -> DataFrame:
    """All (table_name, upstream, hops) that follow from ``found``, by adding one step downstream at a time."""
    frontier = found
    while True:
        step = (
            frontier.select("upstream", F.col("table_name").alias("_via"), (F.col("hops") + 1).alias("hops"))
            .join(edges.select(F.col("upstream").alias("_via"), "table_name"), "_via")
            .select("table_name", "upstream", "hops")
            .distinct()
        )
        frontier = cut_lineage(step.join(found, ["table_name", "upstream"], "left_anti"))
        if frontier.isEmpty():
            return found
        found = found.unionByName(frontier)


def stale_downstream_tables(steps: DataFrame, log: DataFrame) -> DataFrame:
    """Tables out of date because a step that feeds them, over any number of steps, failed last.

    ``hops`` is the fewest steps from a failed step's own target, ``n_broken`` the
    number of failed steps the table depends on.  Failed steps are counted per
    target first: each has one target, so the counts add up.
    """
    cur = current_steps(steps).select("step_id", clean_name("src_table").alias("upstream"), clean_name("dst_table").alias("table_name"))
    cur = cur.where("table_name is not null")
    last = log.groupBy("step_id").agg(F.max(F.struct("started_at", "log_id", "status")).alias("last"))
    failed = last.where(F.upper(F.trim("last.status")) == "FAILED").select("step_id")
    broken = cut_lineage(cur.join(failed, "step_id").groupBy(F.col("table_name").alias("upstream")).agg(F.count(F.lit(1)).alias("n")))
    edges = cut_lineage(cur.where("upstream is not null").select("upstream", "table_name").distinct())
    reached = _extend(broken.select(F.col("upstream").alias("table_name"), "upstream", F.lit(0).alias("hops")), edges)
    return reached.join(broken, "upstream").groupBy("table_name").agg(F.min("hops").cast("int").alias("hops"), F.sum("n").alias("n_broken"))
