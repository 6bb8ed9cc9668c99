"""Regression trees for many series at once.

One shuffle brings the rows of each series together, and its tree grows from
histograms of those rows. That holds one series in memory at a time, so series of
more than ``LONG_SERIES`` rows (an hourly series gets there after 22 years) grow
level by level instead: one level of all their trees is one aggregation by series,
node, feature and bin, which tasks combine before the shuffle.
Bins are quantiles of the series' own values, so its tree does not depend on what
other series there are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BINS = 64
DEPTH = 5
ACCURACY = 10_000
LONG_SERIES = 200_000
NOISE = 1e-9  # a gain below this share of the node's own term is rounding
NODES = "array<struct<feature: int, cut: double, value: double>>"
ARROW_NODES = pa.list_(pa.struct({"feature": pa.int32(), "cut": pa.float64(), "value": pa.float64()}))


def grow_trees(rows: DataFrame, keys: list[str], features: list[str], target: str, depth: int = DEPTH) -> DataFrame:
    """One tree for every series in ``rows``, which has no nulls in features and target.

    Returns one row per series: ``keys`` and ``nodes``. Node 0 is the root, and the
    children of node i are 2i + 1, for rows whose ``feature`` (its position) is at
    most ``cut``, and 2i + 2. A leaf has only a ``value``, the mean target of its
    rows; places without a node are null.
    """
    long = rows.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > LONG_SERIES).select(*keys).checkpoint()
    some_long = not long.isEmpty()
    short = rows.join(F.broadcast(long), keys, "left_anti") if some_long else rows

    def grow(series: pa.Table) -> pa.Table:
        *x, y = (series[c].to_numpy().astype(float) for c in [*features, target])
        return series.select(keys).slice(0, 1).append_column("nodes", pa.array([_tree(np.array(x), y, depth)], ARROW_NODES))

    kinds = "".join(f"`{k.name}` {k.dataType.simpleString()}, " for k in rows.select(*keys).schema)
    # Columns keep their names: Spark plans for minutes if it must carry a condition on all of them over to new ones.
    trees = short.select(*dict.fromkeys([*keys, *features, target])).groupBy(*keys).applyInArrow(grow, f"{kinds}nodes {NODES}")
    if not some_long:
        return trees
    return trees.unionByName(_grow_by_level(rows.join(F.broadcast(long), keys, "left_semi"), keys, features, target, depth))


def _tree(x: np.ndarray, y: np.ndarray, depth: int) -> list[dict | None]:
    """The nodes of one series' tree; ``x`` has one line of values per feature."""
    ranks = -(-np.arange(1, BINS + 1) * len(y) // BINS) - 1
    cuts = np.sort(x, axis=1)[:, ranks]
    cells = np.array([np.searchsorted(c, v) for c, v in zip(cuts, x)]) + BINS * np.arange(len(x))[:, None]
    nodes, node = [], np.zeros(len(y), int)
    for level in range(depth + 1):
        count, total = np.bincount(node, minlength=2 ** level), np.bincount(node, y, 2 ** level)
        if level < depth:
            splits, best = _best_splits(cells, node, y, count[:, None], total[:, None])
        else:
            splits, best = np.zeros(len(count), bool), np.zeros(len(count), int)
        feature, cut = best // BINS, cuts.ravel()[best]
        nodes += [{"feature": f, "cut": c} if s else {"value": t / n} if n else None
                  for s, f, c, t, n in zip(splits, feature, cut, total, count)]
        on = splits[node]
        x, y, cells, node = x[:, on], y[on], cells[:, on], node[on]
        node = 2 * node + (x[feature[node], np.arange(len(node))] > cut[node])
    return nodes


def _best_splits(cells: np.ndarray, node: np.ndarray, y: np.ndarray, count: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node of a level, whether a split gains anything, and the best cell to end the left side with."""
    shape = len(count), len(cells), BINS
    at = (cells + node * len(cells) * BINS).ravel()
    n, left = (np.bincount(at, weights, np.prod(shape)).reshape(shape).cumsum(axis=2).reshape(len(count), -1)
               for weights in (None, np.tile(y, len(cells))))
    inner = (n > 0) & (n < count)
    whole = total ** 2 / np.maximum(count, 1)
    gain = np.where(inner, left ** 2 / np.maximum(n, 1) + (total - left) ** 2 / np.maximum(count - n, 1) - whole, 0)
    # Equal gains go to the first feature and the lowest cut; rounding noise is neither a gain nor a difference.
    noise, most = NOISE * (1 + whole), gain.max(axis=1, keepdims=True)
    return (most > noise).ravel(), np.argmax(inner & (gain >= most - noise), axis=1)


def _grow_by_level(rows: DataFrame, keys: list[str], features: list[str], target: str, depth: int) -> DataFrame:
    """The trees of ``grow_trees`` without holding a series in memory."""
    shares = F.lit([i / BINS for i in range(1, BINS + 1)])
    edges = rows.groupBy(*keys).agg(F.array(*[
        F.array_distinct(F.percentile_approx(F.col(f).cast("double"), shares, ACCURACY)) for f in features]).alias("edges"))
    values = F.array(*[F.col(f).cast("double") for f in features])
    cells = F.zip_with("values", "edges", lambda value, cuts: F.element_at(F.filter(cuts, lambda cut: cut >= value), 1))
    placed = rows.select(*keys, values.alias("values"), F.col(target).cast("double").alias("y")).join(edges, keys).select(
        *keys, "values", "y", cells.alias("cells"), F.lit(0).alias("node")).checkpoint()
    node, found = [*keys, "node"], []
    for _ in range(depth):
        bins = placed.select(*node, "y", F.posexplode("cells").alias("feature", "cut")).groupBy(*node, "feature", "cut").agg(
            F.sum("y").alias("sum"), F.count("*").alias("n"))
        whole = Window.partitionBy(*node, "feature")
        left = whole.orderBy("cut").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        sides = bins.select(*node, "feature", "cut", F.sum("sum").over(left).alias("s"), F.sum("n").over(left).alias("n"),
                            F.sum("sum").over(whole).alias("all_s"), F.sum("n").over(whole).alias("all_n")).where("n < all_n")
        gain = (F.col("s") ** 2 / F.col("n") + (F.col("all_s") - F.col("s")) ** 2 / (F.col("all_n") - F.col("n"))
                - F.col("all_s") ** 2 / F.col("all_n"))
        best = sides.withColumn("gain", gain).where(F.col("gain") > NOISE * (1 + F.col("all_s") ** 2 / F.col("all_n"))).groupBy(*node).agg(
            F.min_by(F.struct("feature", "cut"), F.struct(-F.col("gain"), "feature", "cut")).alias("split")).checkpoint()
        found.append(best.select(*node, "split.feature", "split.cut", F.lit(None).cast("double").alias("value")))
        child = 2 * F.col("node") + F.when(F.get("values", F.col("split.feature")) <= F.col("split.cut"), 1).otherwise(2)
        placed = placed.join(best, node, "left").select(
            *keys, "values", "y", "cells", F.when(F.col("split").isNull(), F.col("node")).otherwise(child).alias("node")).checkpoint()
    nodes = placed.groupBy(*node).agg(F.avg("y").alias("value"))
    for splits in found:
        nodes = nodes.unionByName(splits, allowMissingColumns=True)
    by_place = F.map_from_entries(F.collect_list(F.struct("node", F.struct("feature", "cut", "value"))))
    return nodes.groupBy(*keys).agg(by_place.alias("nodes")).withColumn("nodes", F.transform(
        F.sequence(F.lit(0), F.lit(2 ** (depth + 1) - 2)), lambda i: F.try_element_at("nodes", i)))


def predict(trees: DataFrame, rows: DataFrame, keys: list[str], features: list[str], output: str = "prediction") -> DataFrame:
    """``rows`` with the value of their series' tree; null if a feature or the tree is missing."""
    levels = F.sequence(F.lit(1), F.round(F.log2(F.size("nodes") + 1)).cast("int"))

    def value(values):
        def down(place, _):
            node = F.get("nodes", place)
            side = F.when(F.get(values, node["feature"]) <= node["cut"], 1).otherwise(2)
            return F.when(node["feature"].isNull(), place).otherwise(2 * place + side)

        known = F.forall(values, lambda v: (v > float("-inf")) & (v <= float("inf")))
        return F.when(known, F.get("nodes", F.aggregate(levels, F.lit(0), down))["value"])

    # As the only element of an array, a row's values are put together once, not at every node.
    values = F.array(F.array(*[F.col(f).cast("double") for f in features]))
    return rows.join(trees, keys, "left").withColumn(output, F.get(F.transform(values, value), F.lit(0))).drop("nodes")
