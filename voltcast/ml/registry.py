"""Evaluation reports, model selection and the production registry record."""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast.functions.text import model_base_name, model_family
from voltcast.functions.timefn import parse_version_stamp
from voltcast.session import run_tag
from voltcast.sources.tables import matching_paths

METRICS_SCHEMA = T.StructType([
    T.StructField("model_path", T.StringType()),
    T.StructField("test_data", T.StringType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
])


def report_inventory(reports: DataFrame) -> DataFrame:
    """Reports with model name, family, version time and the head-split flag parsed from them."""
    name = model_base_name(F.col("model_path"))
    stamp = F.regexp_extract(name, r"_model_(.*)$", 1)
    return reports.select(
        "metrics_path",
        name.alias("model_name"),
        model_family(name).alias("family"),
        F.when(F.instr(name, "_model_") > 0, parse_version_stamp(stamp)).alias("trained_at"),
        "test_data",
        F.when(F.col("test_data").isNotNull(), F.col("test_data").contains("head")).alias("is_head"),
        "mae", "rmse", "r2", "written_at",
    )


def latest_per_family(inventory: DataFrame) -> DataFrame:
    """Newest report of each family by ``written_at`` (ties: larger metrics path)."""
    w = Window.partitionBy("family").orderBy(F.desc("written_at"), F.desc("metrics_path"))
    return (
        inventory.where(F.col("family").isNotNull())
        .withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
        .select("family", "model_name", "metrics_path", "written_at", "mae")
    )


def eligible_reports(reports: DataFrame) -> DataFrame:
    return reports.where(F.col("mae").isNotNull() & ~F.isnan("mae"))


def select_champion(reports: DataFrame) -> DataFrame:
    """The eligible report with the lowest MAE (ties: smaller model name, then metrics path).

    Raises when no report has a numeric MAE.
    """
    ranked = eligible_reports(reports).select(
        model_base_name(F.col("model_path")).alias("model_name"),
        "model_path", "mae", "rmse", "r2", "test_data", "metrics_path",
    ).orderBy("mae", "model_name", "metrics_path").limit(1)
    row = ranked.first()
    if row is None:
        raise ValueError("no evaluation report has a numeric MAE; nothing to promote")
    return ranked


def registry_record(champion: DataFrame) -> DataFrame:
    """The nested ``production`` record of the registry."""
    return champion.select(F.struct(
        "model_name", "model_path",
        F.struct("mae", "rmse", "r2").alias("metrics"),
        "test_data", "metrics_path",
    ).alias("production"))


def write_registry(champion: DataFrame, uri: str) -> str:
    """Record the champion as the registry's current production entry (one JSON document).

    Each run writes its own ``version=`` folder and readers take the newest,
    so promoting replaces the production entry without deleting history.
    """
    path = f"{uri.rstrip('/')}/version={run_tag(champion.sparkSession)}"
    registry_record(champion).coalesce(1).write.mode("overwrite").json(path)
    return path


def read_registry(spark: SparkSession, uri: str) -> DataFrame:
    """The champion as a flat row: ``model_name, model_path, mae, rmse, r2, test_data, metrics_path``."""
    versions = spark.read.json(uri)
    newest = versions.agg(F.max("version").alias("version"))
    rec = versions.join(F.broadcast(newest), "version")
    return rec.select("production.model_name", "production.model_path", "production.metrics.mae",
                      "production.metrics.rmse", "production.metrics.r2", "production.test_data",
                      "production.metrics_path")


def write_metrics(metrics: DataFrame, uri: str) -> str:
    """One JSON metrics record per model, filed in a folder named by the model."""
    metrics.select("model_name", "model_path", "test_data", "mae", "rmse", "r2") \
        .write.mode("append").partitionBy("model_name").json(uri)
    return uri


def read_metrics(spark: SparkSession, uri: str) -> DataFrame:
    """Every metrics record under ``uri``, with the file it came from as ``metrics_path``."""
    df = spark.read.schema(METRICS_SCHEMA).option("recursiveFileLookup", "true").json(uri)
    return df.select("*", F.col("_metadata.file_path").alias("metrics_path"))


def save_model(model: PipelineModel, store_uri: str, model_name: str) -> str:
    """Store a model and return its path, which ends in its name.

    Names carry the family and the minute of training, so two fits can have the
    same one. Every fit has a folder of its own, and stored models stay as they are.
    """
    path = f"{store_uri.rstrip('/')}/saved={time.time_ns():020d}-{uuid.uuid4().hex}/{model_name}"
    model.write().save(path)
    return path


def load_model(store_uri: str, model_name: str, model_path: str | None = None) -> PipelineModel:
    """The stored model at ``model_path`` if that is in the store, else the newest of the given name.

    Reports may name paths of the machine that trained a model, which mean nothing here.
    """
    paths = matching_paths(SparkSession.active(), f"{store_uri.rstrip('/')}/saved=*/{model_name}")
    if not paths:
        raise FileNotFoundError(f"model {model_name!r} is not in the model store {store_uri}")
    fit = (model_path or "").rstrip("/").split("/")[-2:]
    own = [path for path in paths if path.split("/")[-2:] == fit]
    return PipelineModel.load((own or paths)[-1])
