"""Hourly demand series: one row per observed start hour (per series key)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.functions.timefn import hour_floor, wallclock_micros


def hourly_demand(sessions: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Total energy, session count and mean energy per start hour and series key.

    A session's whole energy belongs to its start hour. Sessions without a
    start (or without a key) are left out; hours without sessions get no row.
    An hour whose energies are all null totals 0 and has a null mean.

    The aggregation is partial per task before the shuffle, so a hot station
    sends one row per hour and task, never its sessions.
    """
    keys = list(keys)
    df = sessions.where(F.col("start_plugin").isNotNull())
    for k in keys:
        df = df.where(F.col(k).isNotNull())
    if "hour" not in df.columns:
        df = df.withColumn("hour", hour_floor(F.col("start_plugin")))
    return df.groupBy(*keys, "hour").agg(
        F.coalesce(F.sum("el_kwh"), F.lit(0.0)).alias("total_kwh"),
        F.count("*").alias("n_sessions"),
        F.avg("el_kwh").alias("avg_kwh"),
    )


def demand_gaps(hourly: DataFrame, keys: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Coverage of each hourly series: first and last hour, observed and clock hours, gaps.

    Look-backs in the feature table count observed rows, so a series with many
    missing hours has lags that reach further back in time than their names say.
    """
    from pyspark.sql import Window

    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("hour")
    def hours_between(a, b):
        return ((wallclock_micros(b) - wallclock_micros(a)) / F.lit(3_600_000_000)).cast("long")

    step = hours_between(F.lag("hour", 1).over(w), F.col("hour"))
    spans = hourly.select(*keys, "hour", (step - 1).alias("gap"))
    return spans.groupBy(*keys).agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.count("*").alias("observed_hours"),
        (hours_between(F.min("hour"), F.max("hour")) + 1).alias("clock_hours"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("longest_gap_hours"),
    ).withColumn("missing_hours", F.col("clock_hours") - F.col("observed_hours"))
