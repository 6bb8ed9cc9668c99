"""Jobs that fit one tree for each of many series: the coming hour, every station, every month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltcast.ml.series_trees import grow_trees, predict
from voltcast.ml.splits import HOLDOUT_ROWS, keyed_holdout_tail
from voltcast.operators.demand import hourly_demand
from voltcast.operators.features import demand_features
from voltcast.operators.scalars import with_statistic
from voltcast.plans.common import shared, typed_sessions
from voltcast.plans.models import features
from voltcast.schema import FEATURES, TARGET
from voltcast.session import run_tag
from voltcast.sources.tables import write_and_reload

SERIES = ["level", "garage_id"]


def forecast_next_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coming hour's energy of the whole network and of every station, with the features behind it.

    Each series' tree is fitted on all of its complete feature rows. Features
    without enough history are null, and so is the prediction then.
    """
    sessions = typed_sessions(spark, data_dir)
    total = hourly_demand(sessions).select(F.lit("total").alias("level"), F.lit("ALL").alias("garage_id"), "*")
    stations = hourly_demand(sessions, keys=["garage_id"]).select(F.lit("station").alias("level"), "*")
    hourly = total.unionByName(stations).checkpoint()
    coming = hourly.where("level = 'total'").agg((F.max("hour") + F.expr("INTERVAL 1 HOUR")).alias("hour"))
    ahead = with_statistic(hourly.select(*SERIES).distinct(), coming).select(
        "*", *[F.lit(None).cast(hourly.schema[c].dataType).alias(c) for c in (TARGET, "n_sessions", "avg_kwh")])
    rows = demand_features(hourly.unionByName(ahead), keys=SERIES, drop_incomplete=False).checkpoint()
    trees = grow_trees(rows.dropna(subset=[TARGET, *FEATURES]), SERIES, FEATURES, TARGET)
    # Observed hours always have a total, so the coming hour is the row without one.
    return predict(trees, rows.where(F.col(TARGET).isNull()), SERIES, FEATURES).select(*SERIES, "hour", *FEATURES, "prediction")


def train_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of every station's own tree beside those of the naive forecasts; the trees are stored by station."""
    keys = ["garage_id"]
    rows = keyed_holdout_tail(demand_features(hourly_demand(typed_sessions(spark, data_dir), keys=keys), keys=keys),
                              keys, HOLDOUT_ROWS).checkpoint()
    trees = write_and_reload(spark, grow_trees(rows.where("split = 'train'"), keys, FEATURES, TARGET),
                             shared(spark, "models", "stations", f"version={run_tag(spark)}-{uuid.uuid4().hex}"))
    miss = lambda forecast: F.abs(F.when(F.col("split") == "test", F.col(TARGET) - F.col(forecast)))
    test = predict(trees, rows.where("split = 'test'"), keys, FEATURES)
    return test.unionByName(rows.where("split = 'train'"), allowMissingColumns=True).groupBy(*keys).agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test"),
        F.avg(miss("prediction")).alias("mae"), F.sqrt(F.avg(miss("prediction") ** 2)).alias("rmse"),
        F.avg(miss("lag_24")).alias("lag_24_mae"), F.avg(miss("hour_dow_mean")).alias("hour_dow_mean_mae"))


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, errors of a tree fitted on all earlier rows, of the first such tree, and of the same hour yesterday.

    Every test month is a series of its own that holds all earlier rows. The table
    has one row per hour, so these copies stay small.
    """
    rows = features(spark, data_dir).withColumn("month_start", F.date_trunc("month", "hour").cast("timestamp_ntz"))
    counts = sorted((r.month_start, r.n) for r in rows.groupBy("month_start").agg(F.count("*").alias("n")).collect())
    before = {month: sum(n for other, n in counts if other < month) for month, _ in counts}
    months = [month for month, _ in counts if before[month] >= HOLDOUT_ROWS]
    plan = spark.createDataFrame([(m, before[m], months[0]) for m in months],
                                 "month_start timestamp_ntz, n_train long, first_month timestamp_ntz")
    if not months:
        return plan.select("month_start", "n_train", *[F.lit(0).cast(kind).alias(c) for c, kind in (
            ("n_test", "long"), ("retrained_mae", "double"), ("frozen_mae", "double"), ("lag_24_mae", "double"))])
    later = F.filter(F.array(*[F.lit(str(m)).cast("timestamp_ntz") for m in months]), lambda m: m > F.col("hour"))
    train = rows.drop("month_start").withColumn("month_start", F.explode(later))
    trees = grow_trees(train, ["month_start"], FEATURES, TARGET).checkpoint()
    test = predict(trees, rows.join(F.broadcast(plan), "month_start"), ["month_start"], FEATURES, "retrained")
    test = predict(trees.withColumnRenamed("month_start", "first_month"), test, ["first_month"], FEATURES, "frozen")
    miss = lambda forecast: F.avg(F.abs(F.col(TARGET) - F.col(forecast)))
    return test.groupBy("month_start", "n_train").agg(
        F.count("*").alias("n_test"), miss("retrained").alias("retrained_mae"), miss("frozen").alias("frozen_mae"),
        miss("lag_24").alias("lag_24_mae"))
