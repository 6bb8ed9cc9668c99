"""Jobs without an SQL statement, checked against a brute-force computation."""

from __future__ import annotations

import numpy as np

from voltcast.plans import models, profiles
from voltcast.plans.sql_definitions import BUILD_DEMAND_FEATURES_SQL, over_sessions
from voltcast.schema import FEATURES


def test_least_squares_job_matches_numpy(spark, duck, small_dir):
    cols = ["hour", "total_kwh", *FEATURES]
    feats = duck.execute(f"SELECT {', '.join(cols)} FROM ({BUILD_DEMAND_FEATURES_SQL}) ORDER BY hour").fetchall()
    x = np.array([[float(v) for v in r[2:]] for r in feats])
    y = np.array([r[1] for r in feats])
    train_x, train_y, test_x = x[:-720], y[:-720], x[-720:]
    design = np.column_stack([np.ones(len(train_x)), train_x])
    coef = np.linalg.lstsq(design, train_y, rcond=None)[0]
    expected = np.column_stack([np.ones(len(test_x)), test_x]) @ coef
    got = models.train_linear(spark, small_dir).orderBy("hour").collect()
    assert [r.hour for r in got] == [r[0] for r in feats[-720:]]
    assert np.allclose([r.prediction for r in got], expected, rtol=1e-6, atol=1e-6)


def test_histograms_job_matches_numpy(spark, duck, small_dir):
    clean = duck.execute(over_sessions("SELECT el_kwh, start_plugin_hour, duration_hours FROM clean")).fetchall()
    columns = {"el_kwh": 0, "start_plugin_hour": 1, "duration_hours": 2}
    bins = {"el_kwh": 50, "start_plugin_hour": 24, "duration_hours": 50, "long_duration": 10}
    values = {m: np.array([r[i] for r in clean if r[i] is not None], dtype=float) for m, i in columns.items()}
    values["long_duration"] = values["duration_hours"][values["duration_hours"] > 24]
    got = profiles.session_histograms(spark, small_dir).collect()
    for measure, n_bins in bins.items():
        rows = sorted((r for r in got if r.measure == measure), key=lambda r: r.bin)
        counts, edges = np.histogram(values[measure], bins=n_bins)
        assert [r["count"] for r in rows] == list(counts), measure
        assert np.allclose([r.bin_lo for r in rows], edges[:-1]) and np.isclose(rows[-1].bin_hi, edges[-1])


def test_sample_is_a_repeatable_subset_of_the_sessions(spark, small_dir):
    from voltcast.plans.common import typed_sessions

    sample = profiles.sample_sessions(spark, small_dir).collect()
    again = profiles.sample_sessions(spark, small_dir).collect()
    typed = typed_sessions(spark, small_dir).collect()
    assert len(sample) == min(1000, len(typed))
    assert sorted(map(repr, sample)) == sorted(map(repr, again))
    pool = {}
    for row in typed:
        pool[repr(row)] = pool.get(repr(row), 0) + 1
    for row in sample:
        pool[repr(row)] -= 1
    assert min(pool.values()) >= 0


def test_tree_and_scaled_least_squares_laws_on_the_feature_table(spark, duck, small_dir):
    train_y = [r[0] for r in duck.execute(
        f"SELECT total_kwh FROM ({BUILD_DEMAND_FEATURES_SQL}) ORDER BY hour").fetchall()][:-720]
    tree = [r.prediction for r in models.train_decision_tree(spark, small_dir).collect()]
    assert len(set(tree)) <= 32 and min(tree) >= min(train_y) - 1e-9 and max(tree) <= max(train_y) + 1e-9
    plain = {r.hour: r.prediction for r in models.train_linear(spark, small_dir).collect()}
    scaled = {r.hour: r.prediction for r in models.train_scaled_linear(spark, small_dir).collect()}
    assert plain.keys() == scaled.keys()
    assert np.allclose([plain[h] for h in plain], [scaled[h] for h in plain], rtol=1e-6, atol=1e-6)


def test_same_hour_baseline_least_squares_errors(spark, duck, small_dir):
    from voltcast.plans.sql_definitions import HOURLY_DEMAND_SQL

    rows = duck.execute(
        "SELECT total_kwh, n_sessions, avg_kwh, hour(hour), isodow(hour) - 1, month(hour) "
        f"FROM ({HOURLY_DEMAND_SQL}) WHERE avg_kwh IS NOT NULL ORDER BY hour").fetchall()
    y = np.array([r[0] for r in rows])
    x = np.array([[float(v) for v in r[1:]] for r in rows])
    design = np.column_stack([np.ones(len(x)), x])
    coef = np.linalg.lstsq(design[:-720], y[:-720], rcond=None)[0]
    err = y[-720:] - design[-720:] @ coef
    got = {r.family: r for r in models.same_hour_baseline(spark, small_dir).collect()}
    assert got["lr"].n_train == len(y) - 720 and got["lr"].n_test == 720
    assert np.isclose(got["lr"].mae, np.abs(err).mean(), rtol=1e-6)
    assert np.isclose(got["lr"].rmse, np.sqrt((err ** 2).mean()), rtol=1e-6)
    assert set(got) == {"lr", "dt", "xgb"}
