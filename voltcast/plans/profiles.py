"""Exploratory jobs over cleaned sessions and the hourly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.operators import profiles as P
from voltcast.operators.demand import hourly_demand
from voltcast.plans.common import clean_columns, cleaned, cleaned_starts, out, typed_sessions
from voltcast.schema import CLEAN_SESSION_COLUMNS

SAMPLE_SEED = 42


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum and mean session energy for each of the 24 start hours."""
    return P.hour_of_day_profile(cleaned_starts(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy by start hour, one column per weekday Monday to Sunday."""
    return P.weekday_hour_profile(cleaned_starts(spark, data_dir))


def month_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy by start hour, one column per month Jan to Dec (years pooled)."""
    return P.month_hour_profile(cleaned_starts(spark, data_dir))


def weekend_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy by start hour for weekday and weekend sessions."""
    return P.weekend_hour_profile(cleaned_starts(spark, data_dir))


def station_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Energy, sessions and mean energy per station."""
    return P.station_totals(cleaned_starts(spark, data_dir))


def station_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations above the upper interquartile fence of station totals."""
    out(spark)
    return P.station_iqr_outliers(cleaned_starts(spark, data_dir))


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 stations with the most energy."""
    return P.top_stations(cleaned_starts(spark, data_dir), k=15)


def demand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the hourly series."""
    out(spark)
    hourly = hourly_demand(typed_sessions(spark, data_dir)).checkpoint(eager=True)
    return P.describe(hourly, ["total_kwh", "n_sessions", "avg_kwh"])


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per plug-in category and per duration band."""
    return P.category_counts(cleaned(spark, data_dir)[0])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, rows and missing values of every cleaned column."""
    return P.column_profile(cleaned(spark, data_dir)[0].select(*CLEAN_SESSION_COLUMNS))


def session_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-width histograms of energy, start hour, duration and long-stay duration."""
    clean = clean_columns(spark, data_dir, ["el_kwh", "start_plugin_hour", "duration_hours"])
    long = P.unpivot_measures(clean, ["el_kwh", "start_plugin_hour", "duration_hours"])
    stays = clean.where(F.col("duration_hours") > 24).select(
        F.lit("long_duration").alias("measure"), F.col("duration_hours").alias("value")
    )
    bins = {"el_kwh": 50, "start_plugin_hour": 24, "duration_hours": 50, "long_duration": 10}
    return P.histograms(long.unionByName(stays), bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outliers of session energy and duration."""
    clean = clean_columns(spark, data_dir, ["el_kwh", "duration_hours"])
    long = P.unpivot_measures(clean, ["el_kwh", "duration_hours"])
    return P.box_statistics(long, ["measure"])


def grouped_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics by weekday, by month and by start hour."""
    clean = clean_columns(
        spark, data_dir, ["weekdays_plugin", "month_plugin", "start_plugin_hour", "el_kwh", "duration_hours"]
    )
    groupings = {
        "weekdays_plugin": F.col("weekdays_plugin"),
        "month_plugin": F.col("month_plugin"),
        "start_plugin_hour": F.col("start_plugin_hour").cast("string"),
    }
    tagged = clean.select(
        "el_kwh", "duration_hours",
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("grouping"), expr.alias("group_value"))
            for name, expr in groupings.items()
        ])).alias("_g"),
    ).select("_g.grouping", "_g.group_value", "el_kwh", "duration_hours").where(
        F.col("group_value").isNotNull()
    )
    long = P.unpivot_measures(tagged, ["el_kwh", "duration_hours"], keys=["grouping", "group_value"])
    return P.box_statistics(long, ["grouping", "group_value", "measure"])


def start_hour_energy_joint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per start hour and energy cell, and per start and plug-out hour."""
    return P.joint_counts(cleaned(spark, data_dir)[0])


def pairwise_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of start hour, plug-out hour, energy and duration, pair by pair."""
    cols = ["start_plugin_hour", "end_plugout_hour", "el_kwh", "duration_hours"]
    return P.pairwise_correlations(cleaned(spark, data_dir)[0], cols)


def log_energy_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skewness of log energy, missing energy taken as zero."""
    out(spark)
    return P.log_skew(cleaned_starts(spark, data_dir).select("el_kwh").checkpoint(eager=True), "el_kwh")


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of 1,000 typed sessions."""
    return P.sample_rows(typed_sessions(spark, data_dir), n=1000, seed=SAMPLE_SEED)


def approx_demand_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch quantiles of hourly demand and of session energy."""
    typed = typed_sessions(spark, data_dir)
    probs = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    hourly = hourly_demand(typed).select(F.lit("total_kwh").alias("measure"), F.col("total_kwh").alias("value"))
    energy = typed.select(F.lit("el_kwh").alias("measure"), F.col("el_kwh").alias("value"))
    return P.approx_quantiles(hourly.unionByName(energy), probs, ["measure"], accuracy=1000) \
        .select("measure", "p", "n", "value")


def approx_station_hourly_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: observed hours and sketch p50 and p95 of hourly energy."""
    hourly = hourly_demand(typed_sessions(spark, data_dir), keys=["garage_id"])
    q = hourly.groupBy("garage_id").agg(
        F.count("*").alias("hours"),
        F.percentile_approx("total_kwh", [0.5, 0.95], 1000).alias("qs"),
    )
    return q.select("garage_id", "hours", F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p95"))
