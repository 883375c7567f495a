"""Streams over extract files arriving in several batches, stopped and restarted."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import rows_of
from stagehand.operators import ledger, runs
from stagehand.streaming import jobs as streams


def split_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` Parquet files named by arrival order; returns their paths."""
    staged = os.path.join(folder, "staged")
    df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts))).write.partitionBy("_part").parquet(staged)
    paths = []
    for i in range(parts):
        src = os.path.join(staged, f"_part={i}")
        for j, name in enumerate(sorted(f for f in os.listdir(src) if f.endswith(".parquet"))):
            paths.append((os.path.join(src, name), f"batch_{i:03d}_{j}.parquet"))
    return paths


def arrive(paths, inbox, upto):
    os.makedirs(inbox, exist_ok=True)
    for src, name in paths[:upto]:
        dst = os.path.join(inbox, name)
        if not os.path.exists(dst):
            with open(src, "rb") as a, open(dst, "wb") as b:
                b.write(a.read())


def test_month_totals_survive_restart(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    paths = split_files(spark, src, scratch_dir, 4)
    inbox, state = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "state")
    arrive(paths, inbox, len(paths) // 2)
    streams.start_month_totals(spark, inbox, state, max_files_per_trigger=1).awaitTermination()
    arrive(paths, inbox, len(paths))
    streams.start_month_totals(spark, inbox, state, max_files_per_trigger=1).awaitTermination()
    streams.start_month_totals(spark, inbox, state).awaitTermination()
    got = streams.read_month_totals(spark, state)
    want = ledger.family_month_totals(src).drop("n_entries")
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


def test_latest_status_independent_of_batches(spark, sf001, scratch_dir):
    log = spark.read.parquet(os.path.join(sf001, "step_log.parquet"))
    paths = split_files(spark, log, scratch_dir, 5)
    inbox, state = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "state")
    arrive(paths, inbox, 2)
    streams.start_latest_status(spark, inbox, state, max_files_per_trigger=1).awaitTermination()
    arrive(paths, inbox, len(paths))
    streams.start_latest_status(spark, inbox, state, max_files_per_trigger=2).awaitTermination()
    got = streams.read_latest_status(spark, state)
    want = runs.run_status_latest(log)
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())


def test_alerts_are_not_repeated_after_restart(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    paths = split_files(spark, src, scratch_dir, 3)
    inbox, state = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "state")
    arrive(paths, inbox, 1)
    streams.start_late_row_alerts(spark, inbox, state).awaitTermination()
    arrive(paths, inbox, len(paths))
    streams.start_late_row_alerts(spark, inbox, state).awaitTermination()
    streams.start_late_row_alerts(spark, inbox, state).awaitTermination()
    got = streams.read_late_row_alerts(spark, state)
    want = streams.late_rows(src)
    assert rows_of(got.collect()) == rows_of(want.collect())


def test_compaction_keeps_the_answer(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    paths = split_files(spark, src, scratch_dir, 4)
    inbox, state = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "state")
    arrive(paths, inbox, len(paths) // 2)
    streams.start_month_totals(spark, inbox, state, max_files_per_trigger=1).awaitTermination()
    first = streams.compact_month_totals(spark, state)
    assert first is not None and streams.compact_month_totals(spark, state) == first
    arrive(paths, inbox, len(paths))
    streams.start_month_totals(spark, inbox, state, max_files_per_trigger=1).awaitTermination()
    got = streams.read_month_totals(spark, state)
    want = ledger.family_month_totals(src).drop("n_entries")
    assert rows_of(got.collect()) == rows_of(want.select(*got.columns).collect())
    assert streams.compact_month_totals(spark, state) > first
    assert rows_of(streams.read_month_totals(spark, state).collect()) == rows_of(want.select(*got.columns).collect())


def test_alerts_into_a_table_survive_restart(spark, sf001, scratch_dir):
    src = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    paths = split_files(spark, src, scratch_dir, 3)
    inbox, state = os.path.join(scratch_dir, "inbox"), os.path.join(scratch_dir, "state")
    table = "stream_tests.alerts_" + os.path.basename(scratch_dir).replace("-", "_")
    arrive(paths, inbox, 1)
    streams.start_late_row_alerts(spark, inbox, state, table=table).awaitTermination()
    arrive(paths, inbox, len(paths))
    streams.start_late_row_alerts(spark, inbox, state, table=table).awaitTermination()
    got = streams.read_late_row_alerts(spark, state, table)
    assert rows_of(got.collect()) == rows_of(streams.late_rows(src).collect())
