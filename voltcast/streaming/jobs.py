"""Streaming versions of hourly demand, serving monitors and scoring."""

from __future__ import annotations

import hashlib
import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.functions.timefn import instant_to_ntz, ntz_to_instant
from voltcast.ml import registry as R
from voltcast.ml.scoring import score
from voltcast.ml.serving import answer_requests
from voltcast.operators.demand import hourly_demand
from voltcast.operators.monitoring import successful_predictions
from voltcast.plans.common import read_input, shared, table_path
from voltcast.plans.models import model_store
from voltcast.sources.sessions import type_sessions
from voltcast.sources.tables import folder_name, is_directory
from voltcast.streaming.sinks import batch_path, batch_writer, latest_per_key, read_batches, run_available

# Files read per micro-batch; a session can set its own with this setting.
FILES_PER_BATCH_CONF = "voltcast.stream.maxFilesPerTrigger"
FILES_PER_BATCH = 64


def _stream_dir(spark: SparkSession, job: str, source: str) -> str:
    place = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return shared(spark, "streaming", job, tag)


def read_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A table read as a stream of files, with the batch table's schema.

    A table stored as one file is streamed from its folder, filtered to that file.
    """
    path = table_path(data_dir, table)
    schema = spark.read.parquet(path).schema
    per_batch = spark.conf.get(FILES_PER_BATCH_CONF, str(FILES_PER_BATCH))
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", per_batch)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals kept up to date as session rows stream in (late rows included)."""
    base = _stream_dir(spark, "hourly_demand", table_path(data_dir, "charge_sessions"))
    sessions = type_sessions(read_stream(spark, data_dir, "charge_sessions"))
    totals = hourly_demand(sessions)
    run_available(
        totals.writeStream.outputMode("update").foreachBatch(batch_writer(f"{base}/updates")),
        f"{base}/checkpoint",
    )
    return latest_per_key(read_batches(spark, f"{base}/updates"), ["hour"]).select(
        "hour", "total_kwh", "n_sessions", "avg_kwh"
    )


def request_rate_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction calls per one-minute event-time window, counted however late they are logged.

    The stream keeps no state: every micro-batch stores its own counts per minute,
    and a minute's calls are the sum over the batches.
    """
    base = _stream_dir(spark, "request_rate", table_path(data_dir, "scoring_log"))
    calls = read_stream(spark, data_dir, "scoring_log").where(F.col("endpoint") == "/predict")

    def count(batch: DataFrame) -> DataFrame:
        minute = F.window(ntz_to_instant(F.col("ts")), "1 minute").alias("window")
        return batch.groupBy(minute).agg(F.count("*").alias("calls")).select(
            instant_to_ntz(F.col("window.start")).alias("window_start"), "calls")

    run_available(calls.writeStream.foreachBatch(batch_writer(f"{base}/counts", prepare=count)), f"{base}/counts_checkpoint")
    totals = read_batches(spark, f"{base}/counts").groupBy("window_start").agg(F.sum("calls").alias("calls"))
    return totals.select("window_start", "calls", (F.col("calls") / 60.0).alias("per_second"))


def stream_hourly_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful calls and rows scored per serving model and hour, from the log stream.

    Counts are stored per micro-batch and added up, as in :func:`request_rate_per_minute`.
    """
    base = _stream_dir(spark, "model_calls", table_path(data_dir, "scoring_log"))
    calls = successful_predictions(read_stream(spark, data_dir, "scoring_log"))

    def count(batch: DataFrame) -> DataFrame:
        hour = F.window(ntz_to_instant(F.col("ts")), "1 hour").alias("window")
        return batch.groupBy("model_name", hour).agg(
            F.count("*").alias("calls"), F.sum("n_rows").cast("long").alias("rows_scored")
        ).select("model_name", instant_to_ntz(F.col("window.start")).alias("hour"), "calls", "rows_scored")

    run_available(calls.writeStream.foreachBatch(batch_writer(f"{base}/counts", prepare=count)), f"{base}/counts_checkpoint")
    return read_batches(spark, f"{base}/counts").groupBy("model_name", "hour").agg(
        F.sum("calls").alias("calls"), F.sum("rows_scored").alias("rows_scored"))


def _current_champion(spark: SparkSession, data_dir: str):
    """Champion at this moment: re-read the reports and the model store."""
    reports = read_input(spark, data_dir, "model_reports")
    name = R.select_champion(reports).first()["model_name"]
    return name, R.load_model(model_store(spark), name)


def score_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every delivered feature file with the champion of the moment; receipts per delivery."""
    base = _stream_dir(spark, "feature_files", table_path(data_dir, "feature_batches"))
    columns = spark.read.parquet(table_path(data_dir, "feature_batches")).columns

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        name, model = _current_champion(spark, data_dir)
        scored = score(batch, model, name).withColumn(
            "source", folder_name(F.concat_ws("@", "file_key", F.date_format("arrived_at", "yyyyMMdd'T'HHmmssSSSSSS")))
        )
        target = batch_path(f"{base}/predictions", batch, batch_id)
        scored.write.mode("overwrite").partitionBy("source").parquet(target)
        written = spark.read.parquet(target)
        receipts = written.groupBy("source", "file_key", "arrived_at").agg(
            F.count("*").alias("predictions_written")
        ).select(F.concat(F.lit(target + "/source="), F.col("source")).alias("result_key"),
                 "file_key", "arrived_at", "predictions_written")
        receipts.write.mode("overwrite").parquet(batch_path(f"{base}/receipts", batch, batch_id))

    run_available(read_stream(spark, data_dir, "feature_batches").writeStream.foreachBatch(score_batch),
                  f"{base}/checkpoint")
    result = read_batches(spark, f"{base}/predictions")
    return result.select(*columns, "predicted_total_kwh", "model_name")


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests as they arrive; a retried request id is answered once."""
    base = _stream_dir(spark, "requests", table_path(data_dir, "predict_requests"))
    requests = read_stream(spark, data_dir, "predict_requests").dropDuplicates(["request_id"])

    def answer_batch(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        name, model = _current_champion(spark, data_dir)
        answers = answer_requests(batch, model, name)
        target = batch_path(f"{base}/answers", batch, batch_id)
        answers.write.mode("overwrite").parquet(target)
        written = spark.read.parquet(target)
        written.select(
            "request_id", F.col("received_at").alias("ts"), "model_name",
            F.coalesce(F.size("predictions"), F.lit(0)).cast("long").alias("n_rows"),
            F.lit(time.time() - started).alias("batch_seconds"), "status",
        ).write.mode("overwrite").parquet(batch_path(f"{base}/scoring_log", batch, batch_id))

    run_available(requests.writeStream.foreachBatch(answer_batch), f"{base}/checkpoint")
    return read_batches(spark, f"{base}/answers").select(
        "request_id", "status", "n_instances", "model_name", "predictions"
    )
