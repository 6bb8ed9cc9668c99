"""Storage behaviour: nothing earlier is removed, inputs are re-read when they change."""

from __future__ import annotations

import os
import tempfile
import time

import pytest
from pyspark.sql.utils import AnalysisException

from tests.helpers import export_rows, session
from voltcast.ml import registry as R
from voltcast.ml.training import fit
from voltcast.plans.common import median_rate
from voltcast.sources.sessions import spread_narrow_scan
from voltcast.sources.tables import listing_signature, publish, write_table


def test_write_table_keeps_existing_data(spark):
    path = tempfile.mkdtemp(prefix="voltcast-keep-") + "/t"
    write_table(spark.range(3), path)
    with pytest.raises(AnalysisException):
        write_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 3
    write_table(spark.range(5), path, replace=True)
    assert spark.read.parquet(path).count() == 5


def test_fits_of_the_same_minute_keep_their_own_models(spark):
    store = tempfile.mkdtemp(prefix="voltcast-store-")
    df = spark.createDataFrame([(float(i), float(2 * i)) for i in range(20)], "a double, total_kwh double")
    name = "lr_model_20250101_0000"
    first = R.save_model(fit(df, "lr", ["a"]), store, name)
    second = R.save_model(fit(df.withColumn("total_kwh", df.a * -1.0), "lr", ["a"]), store, name)
    slope = lambda *path: R.load_model(store, name, *path).stages[-1].coefficients[0]
    assert slope(first) == pytest.approx(2.0) and slope(second) == pytest.approx(-1.0)
    assert slope() == pytest.approx(-1.0)  # by name, the newest
    assert slope("D:\\models\\" + name) == pytest.approx(-1.0)


def test_registry_and_publish_add_versions(spark):
    base = tempfile.mkdtemp(prefix="voltcast-versions-")
    publish(spark.range(2), base, "features")
    assert [d for d in os.listdir(base + "/parquets/features") if d.startswith("version=")]
    reports = spark.createDataFrame(
        [("r/1", "/m/dt_model_20250101_0900", "tail", 2.0, 3.0, 0.1, None)],
        "metrics_path string, model_path string, test_data string, mae double, rmse double, r2 double, "
        "written_at timestamp_ntz")
    R.write_registry(R.select_champion(reports), base + "/registry")
    assert R.read_registry(spark, base + "/registry").first().model_name == "dt_model_20250101_0900"


def test_narrow_scans_are_spread_and_wide_ones_left_alone(spark):
    one = spark.range(100).coalesce(1)
    assert spread_narrow_scan(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(100).repartition(spark.sparkContext.defaultParallelism * 2)
    assert spread_narrow_scan(wide).rdd.getNumPartitions() == wide.rdd.getNumPartitions()


def test_rate_is_recomputed_when_the_input_changes(spark):
    data = tempfile.mkdtemp(prefix="voltcast-rate-")
    table = os.path.join(data, "charge_sessions.parquet")
    rows = [session("01.01.2024 10:00", kwh=k, hours="1", end="01.01.2024 11:00") for k in (1, 2, 3)]
    export_rows(spark, rows).coalesce(1).write.parquet(table)
    before = listing_signature(spark, table)
    assert median_rate(spark, data) == 2.0
    time.sleep(1.1)
    more = [session("01.01.2024 10:00", kwh=k, hours="1", end="01.01.2024 11:00") for k in (10, 20)]
    export_rows(spark, more).coalesce(1).write.mode("append").parquet(table)
    assert listing_signature(spark, table) != before
    assert median_rate(spark, data) == 3.0
