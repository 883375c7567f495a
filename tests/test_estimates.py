"""Approximate answers within their promised error, and the duration forecast on held-out runs."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from stagehand.operators import forecast, ledger, runs


def test_percentile_ranks_within_one_percent(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "step_log.parquet"))
    got = {r.step_id: r for r in runs.step_duration_percentiles(log).collect()}
    ok = log.dropDuplicates(["log_id"]).where(
        runs.succeeded(F.col("status")) & F.col("read_secs").isNotNull() & F.col("write_secs").isNotNull()
    ).select("step_id", (F.col("read_secs") + F.col("write_secs")).alias("d"))
    per_step = {}
    for r in ok.collect():
        per_step.setdefault(r.step_id, []).append(r.d)
    assert set(per_step) == set(got)
    for sid, values in per_step.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, got[sid].p50), (0.95, got[sid].p95)):
            want_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - want_rank) for r in ranks) <= slack
        assert got[sid].n == n


def test_distinct_accounts_within_five_percent(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    got = ledger.approx_distinct_accounts(rows)
    exact = (
        ledger.with_family(rows).where(F.col("txn_day").isNotNull())
        .groupBy("db_name", "family", F.date_format("txn_day", "yyyyMM").alias("month"))
        .agg(F.count_distinct("account_id").alias("exact"), F.count(F.lit(1)).alias("rows"))
    )
    joined = got.join(exact, ["db_name", "family", "month"]).collect()
    assert len(joined) == got.count() == exact.count()
    for r in joined:
        assert abs(r.n_accounts - r.exact) <= 0.05 * r.exact
        assert r.n_rows == r.rows


def test_heavy_hitters_meet_thresholds(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    n = rows.count()
    exact = {r.account_id: r.c for r in rows.groupBy("account_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.account_id: r for r in ledger.heavy_hitter_accounts(rows).collect()}
    for acct, c in exact.items():
        if acct is not None and c >= 0.01 * n:
            assert acct in got
        if acct in got:
            assert c >= 0.009 * n
            assert abs(got[acct].n_rows - c) <= 0.001 * n


def test_forecast_beats_the_mean_on_held_out_runs(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "step_log.parquet"))
    steps = spark.read.parquet(os.path.join(sf001, "job_steps.parquet"))
    data = forecast.training_rows(log, steps)
    held_out = F.pmod(F.xxhash64("log_id"), F.lit(4)) == 0
    train, test = data.where(~held_out), data.where(held_out)
    models = forecast.fit_duration_models(train)
    scored = forecast.predict(models, test).collect()
    assert scored
    mean_w = train.agg(F.avg("write_secs")).first()[0]
    model_err = sum(abs(r.pred_write_secs - r.write_secs) for r in scored)
    mean_err = sum(abs(mean_w - r.write_secs) for r in scored)
    assert model_err < mean_err
    out = forecast.step_duration_forecast(log, steps).collect()
    assert out and all(r.read_secs >= 0 and r.write_secs >= 0 for r in out)


def test_family_distinct_accounts_within_two_percent(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "ledger_rows.parquet"))
    got = {(r.db_name, r.family): r for r in ledger.family_distinct_accounts(rows).collect()}
    exact = (
        ledger.with_family(rows).where(F.col("txn_day").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("db_name", "family").agg(F.count_distinct("account_id").alias("d"), F.count(F.lit(1)).alias("n"))
    ).collect()
    assert len(exact) == len(got)
    for r in exact:
        g = got[(r.db_name, r.family)]
        assert abs(g.n_accounts - r.d) <= 0.02 * r.d + 1
        assert g.n_rows == r.n
