"""Streams equal their batch versions, also across restarts and new files."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from tests.helpers import export_rows, session
from voltcast.ml import registry as R
from voltcast.ml.training import fit
from voltcast.operators.demand import hourly_demand
from voltcast.plans.models import model_store
from voltcast.schema import FEATURES, INTEGER_FEATURES
from voltcast.sources.sessions import type_sessions
from voltcast.streaming import jobs


@pytest.fixture(autouse=True)
def one_file_per_batch(spark):
    """Small test tables: one file per micro-batch, so several batches run."""
    spark.conf.set(jobs.FILES_PER_BATCH_CONF, "1")
    yield
    spark.conf.unset(jobs.FILES_PER_BATCH_CONF)


def write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_hourly_demand_stream_equals_batch_after_restart(spark):
    data = tempfile.mkdtemp(prefix="voltcast-stream-")
    table = os.path.join(data, "charge_sessions.parquet")
    first = [session(f"0{d}.01.2024 1{h}:05", kwh=d + h) for d in range(1, 4) for h in range(3)]
    late = [session("01.01.2024 10:40", kwh=100), session("02.01.2024 09:00", kwh=None)]
    write_part(export_rows(spark, first), table, "part=1")
    result = jobs.stream_hourly_demand(spark, data)
    assert_same_rows(result.collect(), hourly_demand(type_sessions(export_rows(spark, first))).collect())
    write_part(export_rows(spark, late), table, "part=2")
    again = jobs.stream_hourly_demand(spark, data)
    expected = hourly_demand(type_sessions(export_rows(spark, first + late))).collect()
    assert_same_rows(again.collect(), expected)
    assert_same_rows(jobs.stream_hourly_demand(spark, data).collect(), expected)


def test_request_rate_counts_late_calls_in_their_own_window(spark):
    data = tempfile.mkdtemp(prefix="voltcast-stream-")
    table = os.path.join(data, "scoring_log.parquet")
    t0 = dt.datetime(2025, 1, 1, 12)
    schema = ("call_id long, ts timestamp_ntz, endpoint string, model_name string, status_code int, "
              "n_rows long, latency_seconds double")
    batches = [
        [(1, t0, "/predict", "m", 200, 1, 0.1), (2, t0 + dt.timedelta(seconds=30), "/predict", "m", 422, 0, 0.1),
         (3, t0 + dt.timedelta(minutes=1), "/health", "m", 200, 0, 0.1)],
        [(4, t0 + dt.timedelta(hours=6), "/predict", "m", 200, 1, 0.1)],
        [(5, t0 + dt.timedelta(seconds=10), "/predict", "m", 200, 1, 0.1)],
    ]
    for i, rows in enumerate(batches):
        write_part(spark.createDataFrame(rows, schema), table, f"part={i}")
    got = {r.window_start: (r.calls, r.per_second) for r in jobs.request_rate_per_minute(spark, data).collect()}
    assert got == {t0: (3, 3 / 60), t0 + dt.timedelta(hours=6): (1, 1 / 60)}
    calls = {(r.model_name, r.hour): (r.calls, r.rows_scored) for r in jobs.stream_hourly_model_calls(spark, data).collect()}
    assert calls == {("m", t0): (2, 2), ("m", t0 + dt.timedelta(hours=6)): (1, 1)}


def test_stream_requests_answer_a_retry_once(spark):
    data = tempfile.mkdtemp(prefix="voltcast-stream-")
    schema = ", ".join(f"{n} {'int' if n in INTEGER_FEATURES else 'double'}" for n in FEATURES) + ", total_kwh double"
    rows = [tuple(float(i * j % 7) if n not in INTEGER_FEATURES else (i + j) % 3 for j, n in enumerate(FEATURES))
            + (float(i),) for i in range(40)]
    R.save_model(fit(spark.createDataFrame(rows, schema), "dt"), model_store(spark), "dt_model_20250101_0000")
    reports = spark.createDataFrame(
        [("r/1", "/models/dt_model_20250101_0000.joblib", "tail", 1.0, 1.0, 0.5, dt.datetime(2025, 1, 1))],
        "metrics_path string, model_path string, test_data string, mae double, rmse double, r2 double, "
        "written_at timestamp_ntz")
    reports.write.parquet(os.path.join(data, "model_reports.parquet"))
    # Made-up request bodies; the second file repeats the first request.
    inst = {n: (1 if n in INTEGER_FEATURES else 0.5) for n in FEATURES}
    body = json.dumps({"instances": [inst, inst]})
    t = dt.datetime(2025, 2, 1)
    table = os.path.join(data, "predict_requests.parquet")
    req_schema = "request_id string, received_at timestamp_ntz, body string"
    write_part(spark.createDataFrame([("a" * 32, t, body), ("b" * 32, t, "{bad")], req_schema), table, "part=0")
    write_part(spark.createDataFrame([("a" * 32, t, body)], req_schema), table, "part=1")
    got = jobs.stream_score_requests(spark, data).collect()
    assert sorted((r.request_id[0], r.status, r.n_instances) for r in got) == [("a", "ok", 2), ("b", "rejected", None)]
    ok = [r for r in got if r.status == "ok"][0]
    assert ok.model_name == "dt_model_20250101_0000" and len(ok.predictions) == 2


def test_feature_files_scored_per_delivery(spark):
    data = tempfile.mkdtemp(prefix="voltcast-stream-")
    schema = ", ".join(f"{n} {'int' if n in INTEGER_FEATURES else 'double'}" for n in FEATURES)
    rows = [tuple(float(i * j % 5) if n not in INTEGER_FEATURES else (i + j) % 3 for j, n in enumerate(FEATURES))
            for i in range(30)]
    train = spark.createDataFrame(rows, schema).withColumn("total_kwh", F.col("lag_1") * 2)
    R.save_model(fit(train, "lr"), model_store(spark), "lr_model_20250101_0000")
    spark.createDataFrame(
        [("r/1", "C:\\m\\lr_model_20250101_0000.joblib", "tail", 1.0, 1.0, 0.5, dt.datetime(2025, 1, 1))],
        "metrics_path string, model_path string, test_data string, mae double, rmse double, r2 double, "
        "written_at timestamp_ntz").write.parquet(os.path.join(data, "model_reports.parquet"))
    feats = spark.createDataFrame(rows[:4], schema).coalesce(1)
    meta = F.struct(F.lit("incoming/feat_all_1.parquet").alias("file_key"))
    first = feats.select(F.monotonically_increasing_id().alias("feature_row_id"), meta.file_key.alias("file_key"),
                         F.lit(0).alias("row_in_file"), F.lit("ALL").alias("series_key"),
                         F.lit(dt.datetime(2025, 1, 1)).alias("hour"),
                         F.lit(dt.datetime(2025, 1, 2)).alias("arrived_at"), *FEATURES)
    first = first.withColumn("row_in_file", F.col("feature_row_id").cast("int"))
    first = first.withColumn("lag_168", F.when(F.col("row_in_file") == 3, F.lit(float("nan"))).otherwise(F.col("lag_168")))
    table = os.path.join(data, "feature_batches.parquet")
    write_part(first, table, "part=0")
    write_part(first.withColumn("arrived_at", F.lit(dt.datetime(2025, 1, 3))), table, "part=1")
    got = jobs.score_feature_files(spark, data).collect()
    assert len(got) == 8
    assert sum(r.predicted_total_kwh is None for r in got) == 2
    assert {r.model_name for r in got} == {"lr_model_20250101_0000"}
    again = jobs.score_feature_files(spark, data).collect()
    assert len(again) == 8


def test_monitors_do_not_depend_on_file_order(spark):
    """Many small log files, newest hours first, read two at a time."""
    base = tempfile.mkdtemp()
    for i in range(12):
        row = (i, dt.datetime(2025, 1, 5) - dt.timedelta(hours=5 * i), "/predict", "dt_model", 200, 2, 0.1)
        spark.createDataFrame([row], "call_id long, ts timestamp_ntz, endpoint string, model_name string, "
                                     "status_code int, n_rows long, latency_seconds double") \
            .coalesce(1).write.mode("append").parquet(f"{base}/scoring_log.parquet")
    spark.conf.set(jobs.FILES_PER_BATCH_CONF, "2")
    try:
        assert jobs.request_rate_per_minute(spark, base).agg(F.sum("calls")).first()[0] == 12
        assert jobs.stream_hourly_model_calls(spark, base).agg(F.sum("calls"), F.sum("rows_scored")).first() == (12, 24)
    finally:
        spark.conf.unset(jobs.FILES_PER_BATCH_CONF)
