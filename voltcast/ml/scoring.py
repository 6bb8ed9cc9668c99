"""Scoring feature rows with a stored model."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.functions.numeric import is_missing
from voltcast.ml.training import predict
from voltcast.schema import FEATURES, INTEGER_FEATURES

PREDICTION = "predicted_total_kwh"


def complete_features() -> F.Column:
    """True when none of the 22 features is null or NaN."""
    cond = F.lit(True)
    for name in FEATURES:
        col = F.col(name)
        cond = cond & ~(col.isNull() if name in INTEGER_FEATURES else is_missing(col))
    return cond


def score(df: DataFrame, model: PipelineModel, model_name: str) -> DataFrame:
    """Every input column plus ``predicted_total_kwh`` and ``model_name``.

    Features are taken by name in contract order; a row with any missing
    feature keeps a null prediction.
    """
    columns = df.columns
    typed = df.withColumns({
        name: F.col(name).cast("int" if name in INTEGER_FEATURES else "double") for name in FEATURES
    }) if all(c in df.columns for c in FEATURES) else df
    scored = predict(model, typed.withColumn("_complete", complete_features()), output="_prediction")
    return scored.select(
        *[F.col(c) for c in columns],
        F.when(F.col("_complete"), F.col("_prediction")).alias(PREDICTION),
        F.lit(model_name).alias("model_name"),
    )
