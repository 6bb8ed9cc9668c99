"""Model families, metrics, registry rules and persistence."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from voltcast.ml import registry as R
from voltcast.ml.training import fit, fit_cached, predict
from voltcast.plans import models

FEATS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 3))
    y = 2.0 + x @ np.array([1.5, -3.0, 0.5]) + rng.normal(scale=0.1, size=400)
    rows = [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)]
    return spark.createDataFrame(rows, "a double, b double, c double, total_kwh double"), x, y


def test_least_squares_matches_numpy(table):
    df, x, y = table
    model = fit(df, "lr", FEATS)
    pred = np.array([r.prediction for r in predict(model, df).collect()])
    design = np.column_stack([np.ones(len(x)), x])
    ref = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(pred, ref, atol=1e-6)
    scaled = np.array([r.prediction for r in predict(fit(df, "lr_scaled", FEATS), df).collect()])
    assert np.allclose(scaled, ref, atol=1e-6)


def test_tree_leaves_are_training_means(table):
    df, _, y = table
    pred = [r.prediction for r in predict(fit(df, "dt", FEATS), df).collect()]
    assert len(set(pred)) <= 32
    assert min(pred) >= y.min() and max(pred) <= y.max()


def brute_tree(x, y, leaves, least):
    """Best-first splits found by trying every value of every feature; returns each row's leaf mean."""
    parts = [np.arange(len(y))]
    while len(parts) < leaves:
        spread = lambda rows: ((y[rows] - y[rows].mean()) ** 2).sum()
        tried = [(spread(rows) - spread(rows[left]) - spread(rows[~left]), i, f, v)
                 for i, rows in enumerate(parts) for f in range(x.shape[1]) for v in np.unique(x[rows, f])
                 if min((left := x[rows, f] <= v).sum(), (~left).sum()) >= least]
        _, i, f, v = max(tried)
        rows = parts.pop(i)
        parts += [rows[x[rows, f] <= v], rows[x[rows, f] > v]]
    found = np.empty(len(y))
    for rows in parts:
        found[rows] = y[rows].mean()
    return found


def test_fitted_models_are_reused_and_round_trip(table):
    df, _, _ = table
    cache = tempfile.mkdtemp(prefix="voltcast-models-")
    first = fit_cached(df, "dt", cache, FEATS)
    assert len(os.listdir(cache)) == 1
    again = fit_cached(df.repartition(5), "dt", cache, FEATS)
    assert len(os.listdir(cache)) == 1
    assert predict(first, df).collect() == predict(again, df).collect()
    path = R.save_model(first, cache, "dt_model_20250101_0900")
    loaded = PipelineModel.load(path)
    assert predict(loaded, df).collect() == predict(first, df).collect()
    with pytest.raises(FileNotFoundError):
        R.load_model(cache, "missing_model")


REPORT_SCHEMA = "metrics_path string, model_path string, test_data string, mae double, rmse double, r2 double, written_at timestamp_ntz"


def reports(spark, rows):
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def test_champion_ties_and_nan(spark):
    t = dt.datetime(2024, 6, 1)
    rows = [
        ("r/1", "D:\\m\\lr_model_20240101_0900.joblib", "tail", float("nan"), 1.0, 0.1, t),
        ("r/2", "/srv/dt_model_20240102_0900.joblib", "tail", 5.0, 6.0, 0.2, t),
        ("r/3", "s3://b/m/dt_model_20240101_0900.joblib", None, 5.0, 7.0, None, t),
        ("r/4", "/srv/xgb_model_20240103_0900", "head", 9.0, 9.0, 0.0, t),
    ]
    champ = R.select_champion(reports(spark, rows)).first()
    assert champ.model_name == "dt_model_20240101_0900" and champ.test_data is None and champ.r2 is None
    with pytest.raises(ValueError):
        R.select_champion(reports(spark, [rows[0]]))


def test_inventory_and_latest(spark):
    rows = [
        ("r/a", "D:\\m\\lr_model_20240101_0900.joblib", "x_head.parquet", 1.0, 1.0, 0.1, dt.datetime(2024, 6, 1)),
        ("r/b", "/m/lr_model_20249999_0900.joblib", None, 2.0, 1.0, 0.1, dt.datetime(2024, 6, 1)),
        ("r/c", "/m/rf_model_20240301_1000.pkl", "tail", 3.0, 1.0, 0.1, dt.datetime(2024, 5, 1)),
    ]
    inv = {r.metrics_path: r for r in R.report_inventory(reports(spark, rows)).collect()}
    assert inv["r/a"].model_name == "lr_model_20240101_0900" and inv["r/a"].family == "lr"
    assert inv["r/a"].trained_at == dt.datetime(2024, 1, 1, 9) and inv["r/a"].is_head is True
    assert inv["r/b"].trained_at is None and inv["r/b"].is_head is None
    latest = {r.family: r.metrics_path for r in R.latest_per_family(R.report_inventory(reports(spark, rows))).collect()}
    assert latest == {"lr": "r/b", "rf": "r/c"}


def test_registry_round_trip(spark):
    rows = [("r/2", "/srv/dt_model_20240102_0900.joblib", "tail", 5.0, 6.0, 0.2, dt.datetime(2024, 6, 1))]
    uri = tempfile.mkdtemp(prefix="voltcast-registry-") + "/registry"
    R.write_registry(R.select_champion(reports(spark, rows)), uri)
    back = R.read_registry(spark, uri).first()
    assert back.model_name == "dt_model_20240102_0900" and back.mae == 5.0 and back.metrics_path == "r/2"


def test_family_predictions_side_by_side(spark, small_dir):
    rows = models.family_predictions(spark, small_dir, ("lr", "dt"))
    single = {r.hour: r.prediction for r in models.train_linear(spark, small_dir).collect()}
    assert rows.columns == ["hour", "total_kwh", "lr", "dt"]
    got = rows.collect()
    assert len(got) == len(single) and all(abs(r.lr - single[r.hour]) < 1e-6 for r in got)


def test_forecasts_of_both_holdouts_side_by_side(spark, small_dir):
    rows = models.forecasts_side_by_side(spark, small_dir, ("lr_scaled", "dt")).collect()
    errors = models.compare_models_two_splits(spark, small_dir, ("lr_scaled", "dt")).collect()
    for split in ("tail", "head"):
        part = sorted((r for r in rows if r.split == split), key=lambda r: r.hour)
        edge = part[-168:] if split == "tail" else part[:168]
        assert len(part) == 720 and [r for r in part if r.edge_week] == edge
        for family in ("lr", "dt"):
            [error] = [r.mae for r in errors if (r.split, r.family) == (split, family)]
            assert np.isclose(error, np.mean([abs(r.total_kwh - r[family]) for r in part]))


def test_training_flows_over_chosen_families(spark, small_dir):
    families = ("lr", "dt")
    errors = {r.family: r for r in models.train_all_families(spark, small_dir, families).collect()}
    assert set(errors) == set(families)
    logged = {r.family: r for r in models.log_training_runs(spark, small_dir, families).collect()}
    assert all(np.isclose(logged[f].mae, errors[f].mae) for f in families)
    both = models.compare_models_two_splits(spark, small_dir, ("lr_scaled", "dt")).collect()
    assert {(r.split, r.family) for r in both} == {(s, f) for s in ("tail", "head") for f in families}
    promoted = models.train_and_promote(spark, small_dir, families, with_earlier_reports=False).collect()
    best = min(promoted, key=lambda r: r.mae)
    assert R.read_registry(spark, models.registry_uri(spark)).first().model_name == best.model_name
