"""Shared plumbing of the jobs: input paths, output locations, typed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltcast.operators.cleaning import assign_hour, clean_sessions, median_rate_value, repair_start_hour
from voltcast.session import checkpoint_dir, output_path, shared_path
from voltcast.sources.sessions import read_session_export, type_sessions
from voltcast.sources.tables import listing_signature, read_table

STORE_URI_CONF = "voltcast.store.uri"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def raw_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_session_export(spark, table_path(data_dir, "charge_sessions"))


def typed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_sessions(raw_sessions(spark, data_dir))


# Median charging rates computed in this application, by input listing.
_RATES: dict[tuple, float | None] = {}


def median_rate(spark: SparkSession, data_dir: str) -> float | None:
    """The exact median charging rate of a data folder's sessions.

    It takes a few passes over the export, so it is computed once per
    application and input: the key includes every file's size and
    modification time, and a changed input is computed again.
    """
    checkpoint_dir(spark)
    path = table_path(data_dir, "charge_sessions")
    key = (spark.sparkContext.applicationId, listing_signature(spark, path))
    if key not in _RATES:
        _RATES[key] = median_rate_value(typed_sessions(spark, data_dir))
    return _RATES[key]


def cleaned(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    """Cleaned sessions and the median rate used to repair them."""
    rate = median_rate(spark, data_dir)
    return clean_sessions(typed_sessions(spark, data_dir), rate), rate


def cleaned_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions for jobs that read only fields imputation never touches.

    Start time, start hour, hour bucket, station, labels and energy are the
    same before and after imputation and reconciliation, so those jobs skip
    the passes that compute the median charging rate.
    """
    typed = typed_sessions(spark, data_dir)
    return assign_hour(repair_start_hour(typed)).drop(
        "end_plugout", "end_plugout_hour", "duration_hours", "duration_category"
    )


def clean_columns(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Only ``columns`` of the cleaned sessions, checkpointed for jobs that scan them several times.

    Keeping the projection narrow makes the checkpoint a small fraction of the
    export (the free-text remarks never get copied).
    """
    clean, _ = cleaned(spark, data_dir)
    return clean.select(*columns).checkpoint(eager=True)


def store_uri(spark: SparkSession) -> str:
    """Object-store root that stages publish to (``voltcast.store.uri``)."""
    configured = spark.conf.get(STORE_URI_CONF, None)
    return configured.rstrip("/") if configured else shared(spark, "store")


def out(spark: SparkSession, *parts: str) -> str:
    """A folder of this run's outputs (replaced when the same run writes it again)."""
    checkpoint_dir(spark)
    return output_path(spark, *parts)


def shared(spark: SparkSession, *parts: str) -> str:
    """A folder of state kept across runs, which jobs only add to."""
    checkpoint_dir(spark)
    return shared_path(spark, *parts)
