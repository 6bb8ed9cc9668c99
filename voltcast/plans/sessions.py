"""Jobs over the session export: ingest, cleaning, repairs and their audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators import cleaning as C
from voltcast.operators.occupancy import hourly_load, peak_occupancy
from voltcast.plans.common import cleaned, median_rate, out, raw_sessions, store_uri, typed_sessions
from voltcast.schema import CLEAN_SESSION_COLUMNS
from voltcast.sources.sessions import read_session_csv, type_sessions
from voltcast.sources.tables import list_dataset, publish, write_and_reload, write_table


def ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed session table, written as Parquet and published under ``parquets/``."""
    typed = typed_sessions(spark, data_dir)
    result = write_and_reload(spark, typed, out(spark, "sessions", "typed"), replace=True)
    publish(result, store_uri(spark), "sessions")
    return result


def ingest_csv_export(spark: SparkSession, csv_path: str, table_uri: str, store: str | None = None) -> DataFrame:
    """A ``;``-separated CSV export to the typed Parquet table, also published when ``store`` is given.

    Remarks may hold line breaks. ``table_uri`` must not hold data yet: existing data
    there is never removed.
    """
    typed = type_sessions(read_session_csv(spark, csv_path, line_breaks=True))
    result = write_and_reload(spark, typed, table_uri)
    if store:
        publish(result, store, "sessions")
    return result


def clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repaired sessions with the hour bucket, written as Parquet."""
    clean, _ = cleaned(spark, data_dir)
    return write_and_reload(spark, clean.select(*CLEAN_SESSION_COLUMNS), out(spark, "sessions", "clean"), replace=True)


def median_charging_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of energy over stated duration, and how many rates it covers."""
    out(spark)
    return C.median_charging_rate(typed_sessions(spark, data_dir))


def approx_median_charging_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based median rate for very large tables (rank error ≤ 0.01 % of the rates)."""
    return C.approx_median_charging_rate(typed_sessions(spark, data_dir))


def impute_missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions lacking plug-out and duration, with the values cleaning gives them."""
    return C.imputed_sessions(typed_sessions(spark, data_dir), median_rate(spark, data_dir))


def reconcile_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose stated duration is off the clock by more than 0.1 h."""
    return C.reconciled_sessions(typed_sessions(spark, data_dir), median_rate(spark, data_dir))


def start_hour_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose recorded start hour disagrees with the start time."""
    return C.start_hour_repairs(typed_sessions(spark, data_dir))


def dedupe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions with exact repeated rows removed."""
    clean, _ = cleaned(spark, data_dir)
    return C.drop_duplicate_rows(clean.select(*CLEAN_SESSION_COLUMNS))


def incomplete_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions arriving without plug-out, duration and band."""
    return C.incomplete_sessions(typed_sessions(spark, data_dir))


def long_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions longer than 24 hours."""
    clean, _ = cleaned(spark, data_dir)
    return C.long_sessions(clean)


def station_peak_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most cars plugged in at once at every station, and when: how many charging points it needs."""
    clean, _ = cleaned(spark, data_dir)
    return peak_occupancy(clean)


def station_hourly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy that every station delivers in each clock hour, spread over the sessions' stays."""
    clean, _ = cleaned(spark, data_dir)
    return hourly_load(clean)


def session_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw defects and repairs, counted in one row."""
    return C.quality_counts(raw_sessions(spark, data_dir), median_rate(spark, data_dir))


def partition_sessions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sessions written in ``year=/month=`` folders; month filters prune to one folder."""
    clean, _ = cleaned(spark, data_dir)
    dated = clean.select(
        *CLEAN_SESSION_COLUMNS,
        F.year("start_plugin").alias("year"), F.month("start_plugin").alias("month"),
    )
    path = out(spark, "sessions", "by_month")
    # Large months are written by several tasks, small ones by one, so files follow the size of the data.
    balanced = dated.hint("rebalance", F.col("year"), F.col("month"))
    write_table(balanced, path, partition_by=("year", "month"), replace=True)
    return spark.read.parquet(path).select(*CLEAN_SESSION_COLUMNS, "year", "month")


def list_dataset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, size and number of sessions of every file that ``partition_sessions_by_month`` writes."""
    partition_sessions_by_month(spark, data_dir)
    path = out(spark, "sessions", "by_month")
    key = lambda file: F.regexp_extract(file, "year=[^/]*/month=[^/]*/[^/]*$", 0).alias("object_key")
    files = list_dataset(spark, path).select(key("path"), F.col("bytes").alias("size_bytes"))
    rows = spark.read.parquet(path).select(key("_metadata.file_path")).groupBy("object_key").agg(F.count("*").alias("sessions"))
    return files.join(rows, "object_key", "left").select(
        "object_key", "size_bytes", F.coalesce("sessions", F.lit(0)).alias("sessions"))
