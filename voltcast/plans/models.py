"""Jobs that split the feature table, train, evaluate, log and promote models."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltcast.ml import registry as R
from voltcast.ml.boosting import validation_curve
from voltcast.ml.evaluation import regression_metrics
from voltcast.ml.splits import edge_slices, holdout_head, holdout_tail, keyed_holdout_tail
from voltcast.ml.training import fit_cached, predict
from voltcast.operators.demand import hourly_demand
from voltcast.operators.features import demand_features
from voltcast.plans.common import out, read_input, shared, store_uri, typed_sessions
from voltcast.schema import FAMILIES, FEATURES, TARGET
from voltcast.sources.tables import publish, write_and_reload, write_table

HOLDOUT_ROWS = 720
WEEK_ROWS = 168
EXPERIMENT = "ev"
# The leaky baseline: same-hour covariates plus calendar fields.
SAME_HOUR_FEATURES = ["n_sessions", "avg_kwh", "hour_of_day", "day_of_week", "month"]


def model_store(spark: SparkSession) -> str:
    return shared(spark, "models")


def _cache(spark: SparkSession) -> str:
    return shared(spark, "models", "_fitted")


def run_stamp() -> str:
    """Run minute as used in model names (``yyyyMMdd_HHmm``)."""
    return datetime.now().strftime("%Y%m%d_%H%M")


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The global feature table, written once per call so later stages read a file.

    Each call has a folder of its own, so a DataFrame returned by one job stays
    readable while later jobs build their own copy.
    """
    feats = demand_features(hourly_demand(typed_sessions(spark, data_dir)))
    return write_and_reload(spark, feats, out(spark, "features", "model_input", f"call={uuid.uuid4().hex}"))


def tail_split(spark: SparkSession, data_dir: str, n: int = HOLDOUT_ROWS) -> DataFrame:
    return holdout_tail(features(spark, data_dir), n)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 720 feature rows are 'test', earlier rows 'train'."""
    return tail_split(spark, data_dir).select("hour", "split")


def backcast_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 720 feature rows are 'test', later rows 'train'."""
    return holdout_head(features(spark, data_dir), HOLDOUT_ROWS).select("hour", "split")


def station_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's last 720 feature rows are its test set; short stations are left out."""
    keys = ["garage_id"]
    feats = demand_features(hourly_demand(typed_sessions(spark, data_dir), keys=keys), keys=keys)
    return keyed_holdout_tail(feats, keys, HOLDOUT_ROWS).select("garage_id", "hour", "split")


def test_features_uri(spark: SparkSession) -> str:
    return out(spark, "features", "test_features")


def materialize_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test side of the tail holdout, written where evaluation reads it."""
    test = tail_split(spark, data_dir).where(F.col("split") == "test").select("hour", TARGET, *FEATURES)
    return write_and_reload(spark, test, test_features_uri(spark), replace=True)


def edge_week_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last 168 feature rows with actuals and the same-hour-yesterday value."""
    return edge_slices(features(spark, data_dir), WEEK_ROWS).select("side", "hour", TARGET, "lag_24")


def naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of ``lag_24`` and ``hour_dow_mean`` as forecasts of the tail test rows."""
    test = tail_split(spark, data_dir).where(F.col("split") == "test")
    long = test.select(TARGET, F.explode(F.array(
        F.struct(F.lit("lag_24").alias("predictor"), F.col("lag_24").alias("prediction")),
        F.struct(F.lit("hour_dow_mean").alias("predictor"), F.col("hour_dow_mean").alias("prediction")),
    )).alias("_p")).select(TARGET, "_p.*")
    return regression_metrics(long, TARGET, "prediction", by=["predictor"]).select(
        "predictor", "n", "mae", "mse", "rmse", "r2"
    )


def station_naive_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, errors of ``lag_24`` and ``hour_dow_mean`` on that station's last 720 feature rows.

    The baseline a per-station model has to beat; stations with 720 feature
    rows or fewer have no test split and no row.
    """
    keys = ["garage_id"]
    feats = demand_features(hourly_demand(typed_sessions(spark, data_dir), keys=keys), keys=keys)
    test = keyed_holdout_tail(feats, keys, HOLDOUT_ROWS).where(F.col("split") == "test")
    long = test.select("garage_id", TARGET, F.explode(F.array(
        F.struct(F.lit("lag_24").alias("predictor"), F.col("lag_24").alias("prediction")),
        F.struct(F.lit("hour_dow_mean").alias("predictor"), F.col("hour_dow_mean").alias("prediction")),
    )).alias("_p")).select("garage_id", TARGET, "_p.*")
    return regression_metrics(long, TARGET, "prediction", by=["garage_id", "predictor"]).select(
        "garage_id", "predictor", "n", "mae", "rmse", "r2"
    )


def _fit_and_predict(spark, split_df, family, feature_cols=FEATURES, **overrides):
    train = split_df.where(F.col("split") == "train")
    test = split_df.where(F.col("split") == "test")
    model = fit_cached(train, family, _cache(spark), feature_cols, TARGET, **overrides)
    return model, predict(model, test)


def _train_one(spark: SparkSession, data_dir: str, family: str, save_as: str | None) -> DataFrame:
    split_df = tail_split(spark, data_dir)
    model, scored = _fit_and_predict(spark, split_df, family)
    if save_as:
        R.save_model(model, model_store(spark), f"{save_as}_model_{run_stamp()}")
    return scored.select("hour", TARGET, "prediction")


def train_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with intercept; predictions for the tail test rows."""
    return _train_one(spark, data_dir, "lr", "lr")


def train_scaled_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised features, then least squares; predictions for the tail test rows."""
    return _train_one(spark, data_dir, "lr_scaled", None)


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth-5 regression tree; predictions for the tail test rows."""
    return _train_one(spark, data_dir, "dt", "dt")


def train_boosted_100(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 boosted trees of depth 5 at rate 0.3; predictions for the tail test rows."""
    return _train_one(spark, data_dir, "xgb", "xgb")


def train_boosted_2000(spark: SparkSession, data_dir: str) -> DataFrame:
    """2,000 boosted small trees at rate 0.05; predictions for the tail test rows."""
    return _train_one(spark, data_dir, "lgb", "lgb")


def forecasts_side_by_side(spark: SparkSession, data_dir: str,
                           families: tuple[str, ...] = ("lr_scaled", "dt", "xgb", "lgb")) -> DataFrame:
    """Actual energy of every test hour of both holdouts beside each family's prediction.

    ``edge_week`` marks the week at the open end of the history: the last one of
    the tail holdout and the first one of the head holdout.
    """
    feats = features(spark, data_dir)
    result = None
    for name, split in (("tail", holdout_tail), ("head", holdout_head)):
        split_df = split(feats, HOLDOUT_ROWS)
        train, test = split_df.where(F.col("split") == "train"), split_df.where(F.col("split") == "test")
        order = F.desc("hour") if name == "tail" else F.asc("hour")
        edge = test.orderBy(order).limit(WEEK_ROWS).agg((F.min if name == "tail" else F.max)("hour")).first()[0]
        with ThreadPoolExecutor(max_workers=len(families)) as pool:
            fitted = list(pool.map(lambda family: fit_cached(train, family, _cache(spark)), families))
        for family, model in zip(families, fitted):
            test = predict(model, test, output=family.removesuffix("_scaled"))
        in_edge = F.col("hour") >= F.lit(edge) if name == "tail" else F.col("hour") <= F.lit(edge)
        part = test.select(F.lit(name).alias("split"), "hour", TARGET, *[f.removesuffix("_scaled") for f in families],
                           in_edge.alias("edge_week"))
        result = part if result is None else result.unionByName(part)
    return result


def family_predictions(spark: SparkSession, data_dir: str, families: tuple[str, ...] = ("lr", "dt", "xgb")) -> DataFrame:
    """Actual demand of the tail test rows beside the prediction of each family, in a column named by it."""
    split_df = tail_split(spark, data_dir)
    train, scored = split_df.where(F.col("split") == "train"), split_df.where(F.col("split") == "test")
    for family in families:
        scored = predict(fit_cached(train, family, _cache(spark)), scored, output=family)
    return scored.select("hour", TARGET, *families)


def boosting_validation_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test mean squared error after each of the 2,000 boosting rounds."""
    split_df = tail_split(spark, data_dir)
    model, _ = _fit_and_predict(spark, split_df, "lgb")
    return validation_curve(model.stages[-1], split_df.where(F.col("split") == "test"), TARGET)


def _family_metrics(spark, split_df, families, family_names=None, feature_cols=FEATURES):
    """Fit each family on the train rows and compute its test errors; one aggregation for all.

    The families are independent, so they are fitted concurrently from driver
    threads (Spark runs jobs of several threads side by side); the wall time
    is that of the slowest family, not the sum.
    """
    family_names = family_names or {f: f for f in families}
    n_train = split_df.where(F.col("split") == "train").count()
    with ThreadPoolExecutor(max_workers=len(families)) as pool:
        fitted = dict(zip(families, pool.map(
            lambda fam: _fit_and_predict(spark, split_df, fam, feature_cols), families
        )))
    models = {fam: fitted[fam][0] for fam in families}
    scored = None
    for fam in families:
        part = fitted[fam][1].select(F.lit(family_names[fam]).alias("family"), TARGET, "prediction")
        scored = part if scored is None else scored.unionByName(part)
    metrics = regression_metrics(scored, TARGET, "prediction", by=["family"])
    return metrics.withColumn("n_train", F.lit(n_train).cast("long")), models


def train_all_families(spark: SparkSession, data_dir: str, families: tuple[str, ...] = tuple(FAMILIES)) -> DataFrame:
    """Every family (lr, dt, xgb and lgb) on one tail split: test errors per family."""
    metrics, _ = _family_metrics(spark, tail_split(spark, data_dir), list(families))
    return metrics.select("family", "n_train", F.col("n").alias("n_test"), "mae", "rmse", "r2")


def compare_models_two_splits(spark: SparkSession, data_dir: str,
                              families: tuple[str, ...] = ("lr_scaled", "dt", "xgb", "lgb")) -> DataFrame:
    """The families on the tail and the head (backcast) holdouts side by side."""
    feats = features(spark, data_dir)
    names = {family: family.removesuffix("_scaled") for family in families}
    splits = {"tail": holdout_tail(feats, HOLDOUT_ROWS), "head": holdout_head(feats, HOLDOUT_ROWS)}
    with ThreadPoolExecutor(max_workers=len(splits)) as pool:
        results = dict(zip(splits, pool.map(
            lambda name: _family_metrics(spark, splits[name], list(families), names)[0], splits
        )))
    result = None
    for split_name, metrics in results.items():
        part = metrics.select(
            F.lit(split_name).alias("split"), "family", "n_train", F.col("n").alias("n_test"), "mae", "mse", "rmse"
        )
        result = part if result is None else result.unionByName(part)
    return result


def compare_quick_models_two_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The families that fit in about a minute, on both holdouts: a daily check without the 2,000-round model."""
    return compare_models_two_splits(spark, data_dir, ("lr_scaled", "dt", "xgb"))


def same_hour_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaky baseline from same-hour covariates: scaled least squares, tree and boosting."""
    hourly = hourly_demand(typed_sessions(spark, data_dir)).where(F.col("avg_kwh").isNotNull())
    cal = hourly.select(
        "hour", TARGET, F.col("n_sessions").cast("double").alias("n_sessions"), "avg_kwh",
        F.hour("hour").alias("hour_of_day"), F.weekday("hour").alias("day_of_week"), F.month("hour").alias("month"),
    )
    split_df = holdout_tail(write_and_reload(spark, cal, out(spark, "features", "same_hour", f"call={uuid.uuid4().hex}")), HOLDOUT_ROWS)
    names = {"lr_scaled": "lr", "dt": "dt", "xgb": "xgb"}
    metrics, _ = _family_metrics(spark, split_df, list(names), names, SAME_HOUR_FEATURES)
    return metrics.select("family", "n_train", F.col("n").alias("n_test"), "mae", "rmse")


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("experiment", T.StringType()),
    T.StructField("run_name", T.StringType()), T.StructField("family", T.StringType()),
    T.StructField("model_name", T.StringType()), T.StructField("trained_at", T.TimestampNTZType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
])


def runs_uri(spark: SparkSession) -> str:
    return shared(spark, "experiment_runs")


def log_runs(spark: SparkSession, metrics: DataFrame, trained_at: datetime) -> DataFrame:
    """Append one run record per family of ``metrics``; returns the appended records."""
    stamp = trained_at.strftime("%Y%m%d_%H%M")
    families = [r["family"] for r in metrics.select("family").collect()]
    ids = {fam: uuid.uuid4().hex for fam in families}
    base = spark.createDataFrame(
        [(ids[f], EXPERIMENT, f, f, f"{f}_model_{stamp}", trained_at.replace(microsecond=0), {"model_type": f})
         for f in families],
        RUN_SCHEMA,
    )
    records = base.join(metrics.select("family", "mae", "rmse", "r2"), "family").select(
        "run_id", "experiment", "run_name", "family", "model_name", "trained_at", "params", "mae", "rmse", "r2"
    )
    uri = runs_uri(spark)
    records.write.mode("append").parquet(uri)
    return spark.read.parquet(uri).where(F.col("run_id").isin(list(ids.values())))


def log_training_runs(spark: SparkSession, data_dir: str, families: tuple[str, ...] = tuple(FAMILIES)) -> DataFrame:
    """Train every family and append one experiment-run record per model."""
    metrics = train_all_families(spark, data_dir, families).checkpoint(eager=True)  # read twice below
    return log_runs(spark, metrics, datetime.now())


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "model_reports")


def report_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every evaluation report with model name, family and version time parsed."""
    return R.report_inventory(reports(spark, data_dir))


def latest_report_per_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest report of each family."""
    return R.latest_per_family(R.report_inventory(reports(spark, data_dir)))


def registry_uri(spark: SparkSession) -> str:
    return shared(spark, "registry")


def promote_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-MAE report becomes the production record of the registry."""
    champion = R.select_champion(reports(spark, data_dir))
    R.write_registry(champion, registry_uri(spark))
    return champion


def train_and_promote(spark: SparkSession, data_dir: str, families: tuple[str, ...] = tuple(FAMILIES),
                      with_earlier_reports: bool = True) -> DataFrame:
    """Features, split, a fit of each family, evaluation, reports, run log and promotion in one run.

    The promoted model is the best of this run, and of the reports in the data
    folder if ``with_earlier_reports`` is set.
    """
    feats = features(spark, data_dir)
    publish(feats, store_uri(spark), "features")
    split_df = holdout_tail(feats, HOLDOUT_ROWS)
    test_uri = test_features_uri(spark)
    write_table(split_df.where(F.col("split") == "test").select("hour", TARGET, *FEATURES), test_uri, replace=True)
    trained_at = datetime.now()
    stamp = trained_at.strftime("%Y%m%d_%H%M")
    metrics, models = _family_metrics(spark, split_df, list(families))
    store = model_store(spark)
    paths = {fam: R.save_model(models[fam], store, f"{fam}_model_{stamp}") for fam in families}
    path_rows = spark.createDataFrame(list(paths.items()), "family string, model_path string")
    named = metrics.join(path_rows, "family").select(
        "family", F.concat(F.col("family"), F.lit(f"_model_{stamp}")).alias("model_name"), "model_path",
        F.lit(test_uri).alias("test_data"), "n_train", F.col("n").alias("n_test"), "mae", "rmse", "r2",
    ).checkpoint(eager=True)
    reports_uri = shared(spark, "reports")
    R.write_metrics(named, reports_uri)
    log_runs(spark, named, trained_at)
    written = R.read_metrics(spark, reports_uri).join(
        named.select("model_path"), "model_path", "left_semi"
    )
    columns = ["model_path", "test_data", "mae", "rmse", "r2", "metrics_path"]
    candidates = written.select(columns)
    if with_earlier_reports:
        candidates = candidates.unionByName(reports(spark, data_dir).select(columns))
    R.write_registry(R.select_champion(candidates), registry_uri(spark))
    return named.select("family", "model_name", "n_train", "n_test", "mae", "rmse", "r2")


def train_and_promote_quick_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training run of lr, dt and xgb that promotes the best of them, for frequent retraining."""
    return train_and_promote(spark, data_dir, ("lr", "dt", "xgb"), with_earlier_reports=False)


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score the tail test rows with the model at ``model_path``; write metrics and residuals.

    The metrics record names the model by its path's base name.
    """
    from pyspark.ml import PipelineModel

    model = PipelineModel.load(model_path)
    test = tail_split(spark, data_dir).where(F.col("split") == "test")
    scored = predict(model, test).select("hour", TARGET, "prediction",
                                          (F.col(TARGET) - F.col("prediction")).alias("residual"))
    name = model_path.rstrip("/").replace("\\", "/").rsplit("/", 1)[-1].rsplit(".", 1)[0]
    result = write_and_reload(spark, scored, out(spark, "residuals", name), replace=True)
    m = regression_metrics(result, TARGET, "prediction").select(
        F.lit(name).alias("model_name"), F.lit(model_path).alias("model_path"),
        F.lit(test_features_uri(spark)).alias("test_data"), "mae", "rmse", "r2",
    )
    R.write_metrics(m, shared(spark, "reports"))
    return result
