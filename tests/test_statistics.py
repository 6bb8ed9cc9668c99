"""Order statistics, histograms and samples against brute-force answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from voltcast.operators.order_stats import exact_quantiles
from voltcast.operators.profiles import box_statistics, histograms, sample_rows


def test_narrowed_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(7)
    values = np.concatenate([rng.normal(size=3000), np.full(500, 1.25), rng.exponential(size=1500)])
    groups = np.where(np.arange(len(values)) % 3 == 0, "a", "b")
    df = spark.createDataFrame([(str(g), float(v)) for g, v in zip(groups, values)], "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "v", probs, keys=["g"], band_limit=50).orderBy("g").collect()
    for row in got:
        ref = np.percentile(values[groups == row.g], [p * 100 for p in probs])
        assert row.n == int((groups == row.g).sum())
        assert np.allclose([row[f"q{i}"] for i in range(len(probs))], ref, rtol=1e-12, atol=1e-12)


def test_copies_of_one_value_are_counted_not_sorted(spark):
    values = [2.5] * 900 + [float(i) for i in range(30)] + [1e300, -1e300]
    df = spark.createDataFrame([(None if i % 2 else "a", v) for i, v in enumerate(values)], "g string, v double")
    # With a limit of one row, every cell is cut until its values are equal.
    got = {r.g: r for r in exact_quantiles(df, "v", [0.01, 0.5, 0.97, 1.0], keys=["g"], band_limit=1).collect()}
    assert len(got) == 2
    for name, odd in (("a", 0), (None, 1)):
        assert np.allclose([got[name][f"q{i}"] for i in range(4)], np.percentile(values[odd::2], [1, 50, 97, 100]))


def test_box_statistics_by_hand(spark):
    df = spark.createDataFrame([("x", float(v)) for v in (1, 2, 3, 4, 5, 100, -50)] + [("x", None)], "g string, value double")
    row = box_statistics(df, ["g"]).first()
    assert (row.n, row.q1, row.median, row.q3) == (7, 1.5, 3.0, 4.5)
    assert (row.whisker_low, row.whisker_high, row.outliers) == (1.0, 5.0, 2)


def test_quantiles_with_infinities(spark):
    df = spark.createDataFrame([(float(x),) for x in (1.0, float("inf"), 2.0, float("-inf"))], "v double")
    row = exact_quantiles(df, "v", [0.5, 1.0], names=["m", "top"]).first()
    assert row.m == 1.5 and row.top == float("inf")


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.round(rng.gamma(2.0, 5.0, size=2000), 2)
    df = spark.createDataFrame([("x", float(v)) for v in values], "measure string, value double")
    got = histograms(df, {"x": 50}).orderBy("bin").collect()
    counts, edges = np.histogram(values, bins=50)
    assert [r["count"] for r in got] == list(counts)
    assert sum(r["count"] for r in got) == len(values)
    assert np.isclose(got[0].bin_lo, edges[0]) and np.isclose(got[-1].bin_hi, edges[-1])


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([("x", 4.0)] * 5, "measure string, value double")
    got = histograms(df, {"x": 10}).orderBy("bin").collect()
    assert len(got) == 10 and got[0]["count"] == 5 and all(r.bin_lo == r.bin_hi == 4.0 for r in got)


def test_sample_is_repeatable_and_partition_free(spark):
    df = spark.createDataFrame([(i % 50, f"r{i % 60}") for i in range(3000)], "a long, b string")
    s1 = sorted(sample_rows(df.repartition(3), 100, seed=5).collect())
    s2 = sorted(sample_rows(df.repartition(11), 100, seed=5).collect())
    assert s1 == s2 and len(s1) == 100
    assert set(s1) <= set(df.collect())
    assert sample_rows(df, 5000, seed=1).count() == 3000
    assert sorted(sample_rows(df, 100, seed=6).collect()) != s1
    assert df.where(F.lit(False)).transform(lambda d: sample_rows(d, 10, 1)).count() == 0
