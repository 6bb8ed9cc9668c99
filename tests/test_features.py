"""Demand series and past-only features on hand-made hourly totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import export_rows, session
from voltcast.ml.splits import holdout_tail
from voltcast.operators.demand import hourly_demand
from voltcast.operators.features import demand_features
from voltcast.sources.sessions import type_sessions

T0 = dt.datetime(2024, 1, 1)


def hourly(spark, pairs, keys=()):
    schema = "hour timestamp_ntz, total_kwh double, n_sessions long, avg_kwh double"
    rows = [(T0 + dt.timedelta(hours=h), float(v), 1, float(v)) for h, v in pairs]
    return spark.createDataFrame(rows, schema)


def test_hour_with_only_missing_energy(spark):
    rows = [session("01.01.2024 10:05", kwh=None), session("01.01.2024 11:05", kwh=3)]
    h = hourly_demand(type_sessions(export_rows(spark, rows))).orderBy("hour").collect()
    assert [(r.total_kwh, r.n_sessions, r.avg_kwh) for r in h] == [(0.0, 1, None), (3.0, 1, 3.0)]


def test_lags_count_rows_not_hours(spark):
    df = demand_features(hourly(spark, [(0, 1), (1, 2), (5, 3)]), drop_incomplete=False).orderBy("hour")
    assert [r.lag_1 for r in df.collect()] == [None, 1.0, 2.0]


def test_rolling_mean_needs_a_full_window(spark):
    df = demand_features(hourly(spark, [(0, 1), (1, 2), (2, 3), (3, 4)]), drop_incomplete=False).orderBy("hour")
    assert [r.roll_mean_3h for r in df.collect()] == [None, None, None, 2.0]


def test_slot_mean_uses_earlier_slot_rows(spark):
    mondays = [(24 * 7 * i + 10, v) for i, v in enumerate((10, 20, 60))]
    df = demand_features(hourly(spark, mondays), drop_incomplete=False).orderBy("hour")
    assert [r.hour_dow_mean for r in df.collect()] == [None, 10.0, 15.0]
    assert {r.day_of_week for r in df.collect()} == {0}


def test_warm_up_and_split_sizes(spark):
    feats = demand_features(hourly(spark, [(h, h % 7 + 1) for h in range(1000)]))
    assert feats.count() == 832
    split = holdout_tail(feats, 720).groupBy("split").count().collect()
    assert dict((r.split, r["count"]) for r in split) == {"train": 112, "test": 720}


def test_keyed_series_equal_separate_runs(spark):
    a = hourly(spark, [(h, h % 5 + 1) for h in range(400)]).withColumn("k", F.lit("a"))
    b = hourly(spark, [(h, h % 3 + 2) for h in range(0, 600, 2)]).withColumn("k", F.lit("b"))
    keyed = demand_features(a.unionByName(b), keys=["k"])
    for key, part in (("a", a), ("b", b)):
        alone = demand_features(part.drop("k")).orderBy("hour").collect()
        together = keyed.where(F.col("k") == key).drop("k").orderBy("hour").collect()
        assert alone == together


def test_features_ignore_partitioning(spark):
    base = hourly(spark, [(h, (h * 7919) % 13) for h in range(500)])
    one = demand_features(base.coalesce(1)).orderBy("hour").collect()
    many = demand_features(base.repartition(7)).orderBy("hour").collect()
    assert one == many


def test_changing_an_hour_changes_no_earlier_feature(spark):
    pairs = [(h, h % 11) for h in range(400)]
    changed = [(h, v + 100 if h == 300 else v) for h, v in pairs]
    a = demand_features(hourly(spark, pairs), drop_incomplete=False).where(F.col("hour") <= T0 + dt.timedelta(hours=300))
    b = demand_features(hourly(spark, changed), drop_incomplete=False).where(F.col("hour") <= T0 + dt.timedelta(hours=300))
    cols = [c for c in a.columns if c != "total_kwh"]
    assert a.select(cols).orderBy("hour").collect() == b.select(cols).orderBy("hour").collect()
