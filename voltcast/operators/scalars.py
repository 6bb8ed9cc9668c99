"""Attaching table-wide statistics (a median, a fence, a count) to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_statistic_key"


def with_statistic(df: DataFrame, stats: DataFrame) -> DataFrame:
    """Every row of ``df`` with the columns of the one-row ``stats`` table.

    The statistic is broadcast and matched on a constant key, so the plan is a
    broadcast hash join, not a cartesian product. An empty ``stats`` gives an
    empty result.
    """
    left = df.withColumn(_KEY, F.lit(1))
    right = F.broadcast(stats.withColumn(_KEY, F.lit(1)))
    return left.join(right, _KEY).drop(_KEY)
