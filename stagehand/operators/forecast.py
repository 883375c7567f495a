"""Forecast step read and write times from past executions.

Transfer time grows with the rows moved and depends on the engines at both
ends, so the model is a linear regression, per target (read seconds, write
seconds), on one-hot source and destination engines and ``log1p(rows)``.
Training and scoring are Spark ML jobs: the data is never collected.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.names import clean_name
from stagehand.operators.runs import succeeded
from stagehand.operators.steps import current_steps

FEATURES = ["src_engine", "dst_engine"]


def training_rows(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Successful executions with engines, rows moved and measured seconds."""
    engines = current_steps(steps).select(
        "step_id",
        clean_name("src_engine").alias("src_engine"),
        F.coalesce(clean_name("dst_engine"), F.lit("none")).alias("dst_engine"),
    )
    ok = log.dropDuplicates(["log_id"]).where(
        succeeded(F.col("status"))
        & F.col("read_secs").isNotNull()
        & F.col("write_secs").isNotNull()
        & F.col("rows_read").isNotNull()
    )
    return ok.join(engines, "step_id").select(
        "log_id", "step_id", "src_engine", "dst_engine", F.log1p(F.col("rows_read").cast("double")).alias("log_rows"), "read_secs", "write_secs"
    )


def _pipeline(label: str) -> Pipeline:
    index = StringIndexer(inputCols=FEATURES, outputCols=[f"{c}_idx" for c in FEATURES], handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES], handleInvalid="keep")
    assemble = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES] + ["log_rows"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol=label, predictionCol=f"pred_{label}", regParam=0.01)
    return Pipeline(stages=[index, onehot, assemble, model])


def fit_duration_models(train: DataFrame) -> tuple[PipelineModel, PipelineModel]:
    """One model for read seconds and one for write seconds."""
    return _pipeline("read_secs").fit(train), _pipeline("write_secs").fit(train)


def predict(models: tuple[PipelineModel, PipelineModel], rows: DataFrame) -> DataFrame:
    """Add ``pred_read_secs`` and ``pred_write_secs`` (never below zero)."""
    read_model, write_model = models
    scored = read_model.transform(rows).select(*rows.columns, "pred_read_secs")
    scored = write_model.transform(scored).select(*scored.columns, "pred_write_secs")
    return scored.withColumn("pred_read_secs", F.greatest(F.col("pred_read_secs"), F.lit(0.0))).withColumn(
        "pred_write_secs", F.greatest(F.col("pred_write_secs"), F.lit(0.0))
    )


def step_duration_forecast(log: DataFrame, steps: DataFrame) -> DataFrame:
    """Predicted read and write seconds of every current step at its median past row count."""
    train = training_rows(log, steps)
    models = fit_duration_models(train)
    expected = train.groupBy("step_id", "src_engine", "dst_engine").agg(
        F.percentile_approx(F.expm1("log_rows"), 0.5).cast("bigint").alias("expected_rows")
    )
    rows = expected.withColumn("log_rows", F.log1p(F.col("expected_rows").cast("double")))
    return predict(models, rows).select(
        "step_id", "src_engine", "dst_engine", "expected_rows",
        F.col("pred_read_secs").alias("read_secs"), F.col("pred_write_secs").alias("write_secs"),
    )
