"""Trees of many series: against brute force, alone against together, and the laws of the jobs that use them."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import export_rows, session
from voltcast.ml import series_trees
from voltcast.ml.series_trees import grow_trees, predict
from voltcast.plans import models, series_models
from voltcast.schema import FEATURES

KEYS, FEATS = ["name"], ["a", "b"]


def brute_tree(x, y, depth):
    """Each row's leaf mean, with splits found by trying every value."""
    tried = [(((y[left := x[:, f] <= v].sum()) ** 2 / left.sum() + y[~left].sum() ** 2 / (~left).sum()) - y.sum() ** 2 / len(y), f, v)
             for f in range(x.shape[1]) for v in np.unique(x[:, f])[:-1]] if depth else []
    best = max(tried, default=(0, 0, 0), key=lambda t: (t[0], -t[1], -t[2]))
    found = np.full(len(y), y.mean())
    if best[0] > 1e-6:
        left = x[:, best[1]] <= best[2]
        found[left], found[~left] = brute_tree(x[left], y[left], depth - 1), brute_tree(x[~left], y[~left], depth - 1)
    return found


def test_trees_of_many_series_equal_brute_force(spark):
    rng = np.random.default_rng(6)
    made = {name: (rng.integers(0, 30, (n, 2)).astype(float), rng.normal(size=n)) for name, n in (("x", 60), ("y", 45), ("one", 1))}
    made["same"] = (np.ones((5, 2)), np.full(5, 3.0))
    rows = spark.createDataFrame([(name, *map(float, a), float(t)) for name, (x, y) in made.items() for a, t in zip(x, y)],
                                 "name string, a double, b double, y double")
    trees = grow_trees(rows, KEYS, FEATS, "y", depth=3)
    got = {(r.name, r.y): r.prediction for r in predict(trees, rows, KEYS, FEATS).collect()}
    for name, (x, y) in made.items():
        assert np.allclose([got[name, t] for t in y], brute_tree(x, y, 3))
    alone = rows.where("name = 'x'")
    again = {r.y: r.prediction for r in predict(grow_trees(alone, KEYS, FEATS, "y", depth=3), alone, KEYS, FEATS).collect()}
    assert again == pytest.approx({t: p for (name, t), p in got.items() if name == "x"})
    odd = spark.createDataFrame([("x", None, 1.0), ("x", float("nan"), 1.0), ("new", 1.0, 1.0)], "name string, a double, b double")
    assert [r.prediction for r in predict(trees, odd, KEYS, FEATS).collect()] == [None] * 3


def test_long_series_get_the_same_trees(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = spark.createDataFrame([(name, i, *map(float, rng.normal(size=3))) for name, n in (("x", 700), ("y", 90)) for i in range(n)],
                                 "name string, i int, a double, b double, y double")
    trees = lambda: {r.name: r.nodes for r in grow_trees(rows, KEYS, FEATS, "y", depth=3).collect()}
    whole = trees()
    monkeypatch.setattr(series_trees, "LONG_SERIES", 100)
    mixed = trees()
    assert whole.keys() == mixed.keys() == {"x", "y"} and whole["y"] == mixed["y"]
    for a, b in zip(whole["x"], mixed["x"], strict=True):
        assert (a.feature, a.cut) == (b.feature, b.cut) and a.value == (b.value and pytest.approx(b.value))


def test_growing_many_trees_takes_as_few_jobs_as_one_pass(spark):
    """Each level of the trees used to read, shuffle and store all rows again."""
    rows = spark.range(4000).selectExpr("cast(id % 40 as string) name", "rand(1) a", "rand(2) b", "rand(3) y").checkpoint()
    spark.sparkContext.setJobGroup("trees", "trees")
    try:
        assert grow_trees(rows, KEYS, FEATS, "y").count() == 40
        jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("trees"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs <= 10


def test_a_prediction_follows_one_path(spark):
    trees = spark.createDataFrame([("x", [(1, 5.0, None), (None, None, 10.0), (0, 2.0, None), None, None, (None, None, 20.0), (None, None, 30.0)])],
                                  f"name string, nodes {series_trees.NODES}")
    rows = spark.createDataFrame([("x", 9.0, 5.0), ("x", 2.0, 5.1), ("x", 2.1, 6.0), ("x", None, 5.0)], "name string, a double, b double")
    found = predict(trees, rows, KEYS, FEATS)
    assert [r.prediction for r in found.collect()] == [10.0, 20.0, 30.0, None]
    # A row's values are put together once, not again at every node.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("array(a#") == 1


def test_station_errors_need_predictions_of_test_rows_only(spark, tmp_path, monkeypatch):
    kwh = [5] * 280 + [h % 7 for h in range(280, 1000)]  # made up: the 112 training rows are all 5
    at = lambda h: (dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)).strftime("%d.%m.%Y %H:%M")
    export_rows(spark, [session(at(h), kwh=v, garage_id=g) for g, n in (("long", 1000), ("short", 500)) for h, v in enumerate(kwh[:n])]
                ).write.parquet(f"{tmp_path}/charge_sessions.parquet")
    predicted = []
    monkeypatch.setattr(series_models, "predict", lambda trees, rows, *args: predicted.append(rows.count()) or predict(trees, rows, *args))
    [row] = series_models.train_station_models(spark, str(tmp_path)).collect()
    misses = np.abs(np.array(kwh[280:]) - 5)
    assert (row.garage_id, row.n_train, row.n_test) == ("long", 112, 720) and predicted == [720]
    assert (row.mae, row.rmse) == pytest.approx((misses.mean(), np.sqrt((misses ** 2).mean())))
    assert row.lag_24_mae == pytest.approx(np.abs(np.array(kwh[280:]) - kwh[256:976]).mean())


def test_next_hour_follows_the_last_observed_one(spark, small_dir):
    rows = series_models.forecast_next_hour(spark, small_dir).collect()
    table = models.features(spark, small_dir)
    last = table.orderBy(F.desc("hour")).first()
    [total] = [r for r in rows if r.level == "total"]
    bounds = table.agg(F.min("total_kwh"), F.max("total_kwh")).first()
    assert total.garage_id == "ALL" and total.lag_1 == last.total_kwh and bounds[0] <= total.prediction <= bounds[1]
    assert len({r.hour for r in rows}) == 1 and len({(r.level, r.garage_id) for r in rows}) == len(rows) > 1
    assert all((r.prediction is None) or all(r[f] is not None for f in FEATURES) for r in rows)


def test_months_are_tested_on_trees_of_earlier_months(spark, small_dir):
    rows = sorted(series_models.monthly_backtest(spark, small_dir).collect())
    assert rows and rows[0].retrained_mae == pytest.approx(rows[0].frozen_mae) and rows[0].n_train >= 720
    assert all(b.n_train == a.n_train + a.n_test for a, b in zip(rows, rows[1:]))
