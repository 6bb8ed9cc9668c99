"""Jobs that build hourly demand series and their feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators.demand import demand_gaps, hourly_demand as hourly
from voltcast.operators.features import demand_features, slot_history as slot
from voltcast.plans.common import out, store_uri, typed_sessions
from voltcast.sources.tables import publish, write_and_reload


def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total energy, sessions and mean energy per observed start hour."""
    return hourly(typed_sessions(spark, data_dir))


def station_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand of every station."""
    return hourly(typed_sessions(spark, data_dir), keys=["garage_id"])


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global feature table (lazy, not written)."""
    return demand_features(hourly(typed_sessions(spark, data_dir)))


def build_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Global hourly feature table, written (keeping ``hour``) and published."""
    result = write_and_reload(spark, feature_table(spark, data_dir), out(spark, "features", "global"), replace=True)
    publish(result, store_uri(spark), "features")
    return result


def build_station_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table per station, written partitioned by station."""
    feats = demand_features(hourly(typed_sessions(spark, data_dir), keys=["garage_id"]), keys=["garage_id"])
    path = out(spark, "features", "by_station")
    result = write_and_reload(spark, feats, path, partition_by=("garage_id",), replace=True)
    return result.select(*feats.columns)


def category_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table per plug-in category."""
    keys = ["plugin_category"]
    return demand_features(hourly(typed_sessions(spark, data_dir), keys=keys), keys=keys)


def slot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fridays at 10:00: demand, the slot's past-only mean and ``lag_168``."""
    return slot(hourly(typed_sessions(spark, data_dir)), hour_of_day=10, day_of_week=4)


def station_demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: observed against clock hours and the longest run of hours without sessions."""
    gaps = demand_gaps(hourly(typed_sessions(spark, data_dir), keys=["garage_id"]), keys=["garage_id"])
    return gaps.select("garage_id", "first_hour", "last_hour", "observed_hours", "clock_hours",
                       "missing_hours", "longest_gap_hours")


def fill_demand_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series with a zero-demand row for every clock hour without sessions, so that lags count hours."""
    series = hourly(typed_sessions(spark, data_dir)).where(F.col("hour").isNotNull())
    span = series.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).where("first is not null")
    clock = span.select(F.explode(F.sequence("first", "last", F.expr("interval 1 hour"))).alias("hour"))
    return clock.join(series, "hour", "left").select(
        "hour", F.coalesce("total_kwh", F.lit(0.0)).alias("total_kwh"),
        F.coalesce("n_sessions", F.lit(0)).cast("long").alias("n_sessions"), "avg_kwh",
        F.col("n_sessions").isNotNull().alias("observed"))
