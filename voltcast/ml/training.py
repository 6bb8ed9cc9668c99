"""ML pipelines for the four forecasting families, and fitting with a model cache.

Families (defaults of the training run):

* ``lr``  – ordinary least squares with intercept;
* ``lr_scaled`` – z-scores fitted on the training rows, then least squares;
* ``dt``  – regression tree of depth 5;
* ``xgb`` – 100 boosted trees of depth 5, learning rate 0.3, penalised leaf values;
* ``lgb`` – 2,000 boosted trees, learning rate 0.05, at most 31 leaves, 20 rows per leaf.

Fitted models are cached under a fingerprint of their training rows and
parameters, so a rerun after a lost executor or driver, or another job on
the same split, loads the model instead of fitting it again. Boosted fits also
save their trees on the way, and resume from them.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.ml.boosting import BoostedTrees, Growth
from voltcast.schema import FEATURES, TARGET
from voltcast.sources.tables import path_exists

SEED = 42
# Rows per training partition: the hourly table is small, and MLlib's tree
# learners pay per task and per round, so partitions follow the data size.
ROWS_PER_PARTITION = 200_000

FAMILY_PARAMS = {
    "lr": {"kind": "ols"},
    "lr_scaled": {"kind": "ols", "scale": True},
    "dt": {"kind": "tree", "maxDepth": 5, "maxBins": 256},
    "xgb": {"kind": "boosted", "rounds": 100, "rate": 0.3, "max_depth": 5, "max_leaves": 32, "penalty": 1.0},
    "lgb": {"kind": "boosted", "rounds": 2000, "rate": 0.05, "max_leaves": 31, "min_rows": 20},
}


def assembler(features=FEATURES, output="features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="keep")


def build_pipeline(family: str, features=FEATURES, target: str = TARGET, progress: str | None = None, **overrides) -> Pipeline:
    """Unfitted pipeline for ``family``; ``overrides`` replace its default parameters.

    ``progress`` is where a long fit may save what it has, to resume from it.
    """
    params = {**FAMILY_PARAMS[family], **overrides}
    kind = params.pop("kind")
    if kind == "boosted":
        return Pipeline(stages=[BoostedTrees(features, target, Growth(**params), progress)])
    stages = [assembler(features, "raw_features" if params.get("scale") else "features")]
    if kind == "ols":
        if params.pop("scale", False):
            stages.append(StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True))
        stages.append(LinearRegression(
            featuresCol="features", labelCol=target, predictionCol="prediction",
            regParam=0.0, elasticNetParam=0.0, solver="normal", fitIntercept=True,
        ))
    elif kind == "tree":
        stages.append(DecisionTreeRegressor(
            featuresCol="features", labelCol=target, predictionCol="prediction", seed=SEED, **params
        ))
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return Pipeline(stages=stages)


def _training_rows(train: DataFrame, features, target) -> tuple[DataFrame, int]:
    rows = train.select(*features, target).dropna()
    n = rows.count()
    if n == 0:
        raise ValueError("no training rows")
    parts = max(1, -(-n // ROWS_PER_PARTITION))
    return rows.repartition(parts), n


def fingerprint(train: DataFrame, family: str, features=FEATURES, target: str = TARGET, **overrides) -> str:
    """Stable id of (training rows, family, parameters); independent of row order.

    Values are rounded to 9 decimals first, so sums that differ only in the
    last bits (another summation order after a shuffle) give the same id.
    """
    cols = [*features, target]
    rounded = [F.round(F.col(c).cast("double"), 9) for c in cols]
    row = train.select(*cols).agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64(*rounded).cast("decimal(38,0)")).alias("h"),
    ).first()
    spec = json.dumps({"family": family, "params": {**FAMILY_PARAMS[family], **overrides},
                       "features": list(features), "target": target, "n": row["n"], "h": str(row["h"])},
                      sort_keys=True)
    return hashlib.sha256(spec.encode()).hexdigest()[:20]


def fit(train: DataFrame, family: str, features=FEATURES, target: str = TARGET, progress: str | None = None,
        **overrides) -> PipelineModel:
    """Fit ``family`` on the non-null training rows."""
    rows, _ = _training_rows(train, features, target)
    rows = rows.persist()
    try:
        return build_pipeline(family, features, target, progress, **overrides).fit(rows)
    finally:
        rows.unpersist()


def fit_cached(train: DataFrame, family: str, cache_uri: str, features=FEATURES, target: str = TARGET,
               **overrides) -> PipelineModel:
    """Like :func:`fit`, but reuse a model already fitted on the same rows and parameters."""
    name = f"{family}-{fingerprint(train, family, features, target, **overrides)}"
    path = f"{cache_uri.rstrip('/')}/{name}"
    spark = train.sparkSession
    if path_exists(spark, path):
        return PipelineModel.load(path)
    progress = f"{cache_uri.rstrip('/')}-progress/{name}"
    model = fit(train, family, features, target, progress, **overrides)
    if not path_exists(spark, path):
        model.write().save(path)
    return model


def predict(model: PipelineModel, df: DataFrame, output: str = "prediction") -> DataFrame:
    """Input columns plus the model's prediction (no clipping at zero)."""
    scored = model.transform(df)
    drop = [c for c in ("features", "raw_features") if c in scored.columns and c not in df.columns]
    scored = scored.drop(*drop)
    return scored.withColumnRenamed("prediction", output) if output != "prediction" else scored
