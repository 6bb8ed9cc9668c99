"""Every exactly-defined job agrees with its plain-SQL statement."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows
from voltcast.ml import registry as R
from voltcast.ml.training import fit
from voltcast.plans import demand, models, profiles, serving, sessions
from voltcast.plans.common import read_input
from voltcast.plans.sql_definitions import BY_JOB
from voltcast.schema import FEATURES, INTEGER_FEATURES
from voltcast.streaming import jobs as streams

JOBS = {
    **{n: getattr(sessions, n) for n in (
        "ingest_sessions", "clean_sessions", "median_charging_rate", "impute_missing_sessions",
        "reconcile_durations", "start_hour_repairs", "dedupe_sessions", "incomplete_sessions", "long_sessions",
        "session_quality_counts", "partition_sessions_by_month", "station_peak_occupancy", "station_hourly_load")},
    **{n: getattr(demand, n) for n in (
        "hourly_demand", "station_hourly_demand", "build_demand_features", "build_station_features",
        "category_demand_features", "slot_history", "station_demand_gaps")},
    **{n: getattr(models, n) for n in (
        "holdout_split", "backcast_split", "materialize_test_features", "edge_week_slice",
        "naive_forecast_errors", "station_naive_forecast_errors", "station_holdout_split", "report_inventory", "latest_report_per_family", "promote_champion")},
    **{n: getattr(profiles, n) for n in (
        "station_totals", "top_stations", "station_iqr_outliers", "hour_of_day_profile", "weekday_hour_profile",
        "month_hour_profile", "weekend_hour_profile", "category_counts", "demand_summary", "box_stats",
        "grouped_box_stats", "start_hour_energy_joint", "pairwise_correlations", "log_energy_skew",
        "column_profile")},
    **{n: getattr(serving, n) for n in (
        "serving_call_counts", "serving_latency_histogram", "validate_feature_files", "parse_arrival_notices",
        "score_notices", "validate_request_instances")},
    **{n: getattr(streams, n) for n in (
        "stream_hourly_demand", "request_rate_per_minute", "stream_hourly_model_calls")},
}


@pytest.fixture(scope="module")
def champion_in_store(spark, small_dir):
    """Stores a small made-up model under the champion's name, so scoring jobs can load it."""
    name = R.select_champion(read_input(spark, small_dir, "model_reports")).first()["model_name"]
    schema = ", ".join(f"{n} {'int' if n in INTEGER_FEATURES else 'double'}" for n in FEATURES) + ", total_kwh double"
    rows = [tuple(float(i + j) if n not in INTEGER_FEATURES else (i * j) % 7 for j, n in enumerate(FEATURES))
            + (float(i % 9),) for i in range(50)]
    R.save_model(fit(spark.createDataFrame(rows, schema), "dt"), models.model_store(spark), name)
    return name


def test_every_statement_has_a_job():
    assert set(BY_JOB) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, duck, small_dir, champion_in_store, name):
    actual = JOBS[name](spark, small_dir).collect()
    expected = duck.execute(BY_JOB[name]).fetchall()
    assert_same_rows(actual, expected)
