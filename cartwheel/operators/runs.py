"""The warehouse run log: audit rows per model and per-run duration, throughput and cost."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Compute cost per hour of a run and a fixed storage cost per run, in dollars.
HOURLY_RATE = 2.50
STORAGE_COST = 0.50

RUN_LOG_SCHEMA = (
    "run_id string, model_name string, run_started_at timestamp, run_completed_at timestamp, "
    "rows_affected bigint, status string"
)

RUN_LOG_SCHEMA_COLUMNS = ["run_id", "model_name", "run_started_at", "run_completed_at", "rows_affected", "status"]


@dataclass
class ModelRun:
    """What happened to one model in one run."""

    run_id: str
    model_name: str
    started_at: dt.datetime
    completed_at: dt.datetime | None
    rows_affected: int | None
    status: str


def audit_rows(spark: SparkSession, runs: list[ModelRun]) -> DataFrame:
    return spark.createDataFrame(
        [(r.run_id, r.model_name, r.started_at, r.completed_at, r.rows_affected, r.status) for r in runs],
        RUN_LOG_SCHEMA,
    )


def run_metrics(run_log: DataFrame, rate: float = HOURLY_RATE, storage: float = STORAGE_COST) -> DataFrame:
    """Per run: models, failed models, start, end, duration, rows, rows per second and cost.

    Identical log rows count once. Models are first reduced per (run, model),
    so distinct counts need no row expansion.
    """
    rows = run_log.distinct()
    per_model = rows.groupBy("run_id", "model_name").agg(
        F.bool_or(F.lower("status") == "error").alias("failed"),
        F.min("run_started_at").alias("started"),
        F.max("run_completed_at").alias("completed"),
        F.sum("rows_affected").alias("rows"),
    )
    per_run = per_model.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("models"),
        F.count_if("failed").alias("failed_models"),
        F.min("started").alias("run_started_at"),
        F.max("completed").alias("run_completed_at"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows_affected"),
    )
    seconds = (F.unix_micros("run_completed_at") - F.unix_micros("run_started_at")) / F.lit(1_000_000.0)
    out = per_run.withColumn("duration_seconds", seconds)
    d = F.col("duration_seconds")
    return out.select(
        "run_id", "models", "failed_models", "run_started_at", "run_completed_at", "duration_seconds",
        F.round(d / 60, 2).alias("duration_minutes"),
        "rows_affected",
        F.when(d > 0, F.col("rows_affected") / d).alias("rows_per_second"),
        (d / 3600 * F.lit(rate) + F.lit(storage)).alias("cost"),
    )
