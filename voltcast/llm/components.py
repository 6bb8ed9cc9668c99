"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns a, b).

    Each round, a node takes the smallest label among its neighbours and then
    the label of that label, so paths halve. Labels are written to shared
    storage every round; nothing but the count of changes reaches the driver.
    """
    ways = F.array(F.struct(F.col("a"), F.col("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stored(edges.where("a <> b").select(F.inline(ways)).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    changed = labels.count()
    while changed:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("before"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("node").alias("to"), F.col("component").alias("further"))
        rounds = stored(lower.join(jump, F.col("component") == F.col("to"), "left").select(
            "node", "before", F.least("component", "further").alias("component")), "labels")
        changed = rounds.where("component <> before").count()
        labels = rounds.select("node", "component")
    return labels
