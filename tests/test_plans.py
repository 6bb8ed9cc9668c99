"""Physical plans: built-in expressions only, pruned scans, keyed windows stay keyed."""

from __future__ import annotations

from voltcast.operators.demand import hourly_demand
from voltcast.operators.features import demand_features
from voltcast.plans import profiles, sessions
from voltcast.plans.common import typed_sessions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_demand_reads_two_columns_and_combines_map_side(spark, small_dir):
    plan = plan_of(hourly_demand(typed_sessions(spark, small_dir)))
    assert "ReadSchema: struct<Start_plugin:string,El_kWh:string>" in plan
    assert plan.count("HashAggregate") >= 2
    assert not any(node in plan for node in PYTHON_NODES)


def test_keyed_windows_have_no_single_partition_exchange(spark, small_dir):
    keys = ["garage_id"]
    feats = demand_features(hourly_demand(typed_sessions(spark, small_dir), keys=keys), keys=keys)
    plan = plan_of(feats)
    assert "SinglePartition" not in plan
    assert "hashpartitioning(garage_id" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_no_python_in_session_and_profile_jobs(spark, small_dir):
    for df in (sessions.start_hour_repairs(spark, small_dir), profiles.station_totals(spark, small_dir),
               profiles.weekday_hour_profile(spark, small_dir), profiles.approx_demand_quantiles(spark, small_dir)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES), plan
