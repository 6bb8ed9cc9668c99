"""Chronological splits of a feature table (counted in rows, not clock hours)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOLDOUT_ROWS = 720


def _cut(features: DataFrame, n: int, newest_first: bool):
    """Hour of the n-th row from the chosen end, and the total row count (two small jobs)."""
    order = F.desc("hour") if newest_first else F.asc("hour")
    edge = features.select("hour").orderBy(order).limit(n)
    cut = edge.agg((F.min if newest_first else F.max)("hour").alias("cut")).first()["cut"]
    total = features.count()
    if total <= n:
        raise ValueError(f"holdout of {n} rows leaves no training rows: the table has {total}")
    return cut


def holdout_tail(features: DataFrame, n: int = HOLDOUT_ROWS) -> DataFrame:
    """``split`` = 'test' for the last ``n`` rows by hour, 'train' for every earlier row."""
    cut = _cut(features, n, newest_first=True)
    return features.withColumn(
        "split", F.when(F.col("hour") >= F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    )


def holdout_head(features: DataFrame, n: int = HOLDOUT_ROWS) -> DataFrame:
    """``split`` = 'test' for the first ``n`` rows by hour (a backcast), 'train' for later rows."""
    cut = _cut(features, n, newest_first=False)
    return features.withColumn(
        "split", F.when(F.col("hour") <= F.lit(cut), F.lit("test")).otherwise(F.lit("train"))
    )


def keyed_holdout_tail(features: DataFrame, keys: list[str], n: int = HOLDOUT_ROWS) -> DataFrame:
    """Per series, the last ``n`` rows are 'test'; series with ``n`` rows or fewer are left out."""
    w = Window.partitionBy(*keys).orderBy(F.desc("hour"))
    whole = Window.partitionBy(*keys)
    ranked = features.withColumn("_from_end", F.row_number().over(w)).withColumn("_rows", F.count("*").over(whole))
    return ranked.where(F.col("_rows") > n).withColumn(
        "split", F.when(F.col("_from_end") <= n, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_from_end", "_rows")


def edge_slices(features: DataFrame, n: int = 168) -> DataFrame:
    """The first and the last ``n`` rows by hour, tagged ``side`` = 'first' / 'last'."""
    first = features.orderBy(F.asc("hour")).limit(n).withColumn("side", F.lit("first"))
    last = features.orderBy(F.desc("hour")).limit(n).withColumn("side", F.lit("last"))
    return first.unionByName(last)
