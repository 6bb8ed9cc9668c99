"""Jobs that validate, score and monitor: tables, notices and requests."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.ml import registry as R
from voltcast.ml.scoring import score
from voltcast.ml.serving import answer_requests
from voltcast.operators import monitoring as M
from voltcast.operators.validation import missing_features, request_instances, validate_instances
from voltcast.plans.common import out, read_input, shared
from voltcast.plans.models import model_store, registry_uri
from voltcast.sources.notices import parse_notices, unreadable_notices
from voltcast.sources.tables import folder_name, write_and_reload, write_table


def champion(spark: SparkSession, data_dir: str) -> tuple[str, PipelineModel]:
    """Name and model of the current champion by the evaluation reports; the registry stays as it is."""
    name = R.select_champion(read_input(spark, data_dir, "model_reports")).first()["model_name"]
    return name, R.load_model(model_store(spark), name)


def run_id() -> str:
    return datetime.now().strftime("%Y%m%d_%H%M%S")


def validate_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows checked for complete features; valid rows and rejects written apart."""
    checked = missing_features(read_input(spark, data_dir, "feature_batches"))
    base = out(spark, "feature_checks")
    write_table(checked.where("valid").drop("missing_fields", "valid"), f"{base}/valid", replace=True)
    write_table(checked.where(~F.col("valid")), f"{base}/rejected", replace=True)
    return checked.select("file_key", "row_in_file", "arrived_at", "feature_row_id", "valid", "missing_fields")


def validate_request_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instance of every request checked against the feature contract."""
    parsed = request_instances(read_input(spark, data_dir, "predict_requests"))
    return validate_instances(parsed).select("request_id", "pos", "valid", "bad_fields")


def parse_arrival_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readable notice and record, keys decoded, repeated deliveries dropped."""
    return parse_notices(read_input(spark, data_dir, "arrival_notices"))


def score_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with the champion's prediction, written per run and source file."""
    name, model = champion(spark, data_dir)
    scored = score(read_input(spark, data_dir, "feature_batches"), model, name)
    return _written_with_receipts(spark, scored, "table", "receipts")


def _written_with_receipts(spark: SparkSession, scored: DataFrame, table: str, receipts: str) -> DataFrame:
    """``scored`` written per run and source file, with a table of what was written where."""
    run = run_id()
    path = out(spark, "predictions", table, f"run_id={run}")
    result = write_and_reload(spark, scored.withColumn("source", folder_name(F.col("file_key"))), path, ("source",), replace=True)
    write_table(scoring_receipts(path, result), out(spark, "predictions", receipts, f"run_id={run}"), replace=True)
    return result.drop("source").select(*scored.columns)


def scoring_receipts(predictions_uri: str, scored: DataFrame) -> DataFrame:
    """Output key and rows written for each delivered file."""
    return scored.groupBy("file_key", "arrived_at").agg(F.count("*").alias("predictions_written")).select(
        F.concat(F.lit(predictions_uri + "/source="), folder_name(F.col("file_key"))).alias("result_key"),
        "file_key", "arrived_at", "predictions_written",
    )


def score_with_registry_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature row with the prediction of the model that the registry names as production.

    Output keys and row counts are written beside the predictions.
    """
    record = R.read_registry(spark, registry_uri(spark)).first()
    if record is None:
        raise FileNotFoundError("the registry names no production model")
    name = record["model_name"]
    model = R.load_model(model_store(spark), name, record["model_path"])
    scored = score(read_input(spark, data_dir, "feature_batches"), model, name)
    return _written_with_receipts(spark, scored, "registry", "registry_receipts")


def score_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first delivery of every file a notice names; report what was written."""
    notices = read_input(spark, data_dir, "arrival_notices")
    base = out(spark, "notices")
    write_table(unreadable_notices(notices), f"{base}/quarantine", replace=True)
    records = parse_notices(notices).where(F.col("object_key").isNotNull())
    batches = read_input(spark, data_dir, "feature_batches")
    deliveries = batches.groupBy("file_key", "arrived_at").agg(F.count("*").alias("rows"))
    first = deliveries.groupBy("file_key").agg(F.min_by("rows", "arrived_at").alias("rows"),
                                                 F.min("arrived_at").alias("arrived_at"))
    named = records.join(first, records.object_key == first.file_key, "left")
    wanted = named.where(F.col("file_key").isNotNull()).select("file_key", "arrived_at").distinct()
    rows = batches.join(wanted, ["file_key", "arrived_at"], "left_semi")
    name, model = champion(spark, data_dir)
    write_table(score(rows, model, name).withColumn("source", folder_name(F.col("file_key"))),
                f"{base}/scored/run_id={run_id()}", ("source",), replace=True)
    return named.select(
        "notice_id", "record_pos", "object_key",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows_written"),
        F.when(F.col("file_key").isNotNull(), F.lit("scored")).otherwise(F.lit("missing")).alias("status"),
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction endpoint over the request table; one scoring-log row per request."""
    name, model = champion(spark, data_dir)
    started = datetime.now()
    answers = answer_requests(read_input(spark, data_dir, "predict_requests"), model, name)
    result = write_and_reload(spark, answers, out(spark, "requests", "answers"), replace=True)
    elapsed = (datetime.now() - started).total_seconds()
    log = result.select(
        "request_id", F.col("received_at").alias("ts"), "model_name",
        F.coalesce(F.size("predictions"), F.lit(0)).cast("long").alias("n_rows"),
        F.lit(elapsed).alias("batch_seconds"), "status",
    )
    log.write.mode("append").parquet(shared(spark, "requests", "scoring_log"))
    return result.select("request_id", "status", "n_instances", "model_name", "predictions")


def serving_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful prediction calls and rows scored per serving model."""
    return M.call_counts(read_input(spark, data_dir, "scoring_log"))


def serving_latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative latency histogram of successful prediction calls."""
    return M.latency_histogram(read_input(spark, data_dir, "scoring_log"))
