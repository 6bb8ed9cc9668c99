"""Serving telemetry from the scoring log: call counters and the latency histogram."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bucket upper bounds of a serving latency histogram, in seconds.
LATENCY_BOUNDS = [0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0, math.inf]


def successful_predictions(log: DataFrame) -> DataFrame:
    """Calls to ``/predict`` that returned 200 and name their model."""
    return log.where(
        (F.col("endpoint") == "/predict") & (F.col("status_code") == 200) & F.col("model_name").isNotNull()
    )


def call_counts(log: DataFrame) -> DataFrame:
    """Successful calls and rows scored per serving model."""
    return successful_predictions(log).groupBy("model_name").agg(
        F.count("*").alias("calls"), F.sum("n_rows").cast("long").alias("rows_scored")
    )


def latency_histogram(log: DataFrame, bounds=LATENCY_BOUNDS) -> DataFrame:
    """Cumulative ``le`` buckets of prediction latency, with the sum and count on every row."""
    lat = F.col("latency_seconds")
    observed = log.where(
        (F.col("endpoint") == "/predict") & (F.col("status_code") == 200) & lat.isNotNull() & ~F.isnan(lat)
    )
    agg = observed.agg(
        *[F.count_if(lat <= F.lit(b)).alias(f"b{i}") for i, b in enumerate(bounds)],
        F.coalesce(F.sum(lat), F.lit(0.0)).alias("latency_sum"),
        F.count("*").alias("latency_count"),
    )
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(float(b)).alias("le"), F.col(f"b{i}").alias("cumulative_count"))
        for i, b in enumerate(bounds)
    ])).alias("_b"), "latency_sum", "latency_count").select("_b.*", "latency_sum", "latency_count")
