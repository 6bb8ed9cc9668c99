"""Exact top-k search by inner product, pruned column block by column block.

Vectors are held column-wise. Scores are accumulated over one block of
dimensions at a time; what the remaining dimensions can still add is bounded by
the product of the vectors' remaining norms. Candidates whose best possible
score lies below the k-th score already certain are dropped, and the survivors
are compacted before the next block.

Queries meet the candidates in blocks of bounded size, so no task holds a whole
table, and each pair of blocks passes on at most k rows per query.

Defined cases: vectors that are null or hold null, NaN or infinite components
take no part; shorter vectors count as padded with zeros; equal scores go to the
smaller id; identical repeated rows count once; fewer than k candidates give
fewer rows; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_BLOCK = 16
QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384


def scaled_integers(vector: Column, scale: int = 256) -> Column:
    """Components as ``floor(scale * x)``; null for a vector that takes no part."""
    exact = lambda x: x.cast("double")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(exact(x)) & (F.abs(exact(x)) != float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(exact(x) * scale).cast("double")))


def _columns(vectors: Iterable[np.ndarray], width: int) -> np.ndarray:
    """Vertical layout: one row per dimension."""
    out = np.zeros((width, len(vectors)))
    for i, vector in enumerate(vectors):
        out[:len(vector), i] = vector
    return out


def _remaining_norms(columns: np.ndarray, cuts: list[int]) -> np.ndarray:
    """Norm of the dimensions from each cut on, for every vector."""
    return np.sqrt([np.square(columns[cut:]).sum(axis=0) for cut in cuts])


def search_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of each query; ``queries`` and ``rows`` are column-wise."""
    width = len(queries)
    # Dimensions with the most mass first, so that bounds tighten early.
    order = np.argsort(-np.square(rows).sum(axis=1), kind="stable")
    queries, rows = queries[order], rows[order]
    cuts = [*range(DIMENSION_BLOCK, width, DIMENSION_BLOCK), width]
    query_rest, row_rest = _remaining_norms(queries, cuts), _remaining_norms(rows, cuts)
    found = []
    chunk = max(1, 4_000_000 // max(1, len(ids)))  # queries whose first scores are held at once
    for start in range(0, len(query_ids), chunk):
        first = queries[:cuts[0], start:start + chunk].T @ rows[:cuts[0]]
        for q, scores in enumerate(first, start):
            alive = np.flatnonzero(ids != query_ids[q])
            scores = scores[alive]
            for step, cut in enumerate(cuts):
                if step:
                    before = cuts[step - 1]
                    scores = scores + queries[before:cut, q] @ rows[before:cut, alive]
                if len(alive) > k:
                    slack = query_rest[step, q] * row_rest[step, alive] * (1 + 1e-9)
                    certain = np.partition(scores - slack, -k)[-k]
                    keep = scores + slack >= certain
                    alive, scores = alive[keep], scores[keep]
            best = np.lexsort((ids[alive], -scores))[:k]
            found.append((np.full(len(best), query_ids[q]), ids[alive][best], scores[best]))
    query, vec, score = (np.concatenate(x) for x in zip(*found)) if found else ([], [], [])
    return pd.DataFrame({"query_id": query, "vec_id": vec, "score": np.asarray(score).astype(np.int64)})


def top_k(vectors: DataFrame, queries: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest inner product for every row that ``queries`` selects, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Scores are
    exact while sums stay below 2^53.
    """
    usable = (
        vectors.select(vectors[key].cast("long").alias("id"), scaled_integers(vectors[vector]).alias("v"),
                       F.coalesce(queries, F.lit(False)).alias("asked"))
        .where("id is not null and v is not null").distinct()
    )
    asked, rows = usable.agg(F.count_if("asked"), F.count("*")).first()
    query_blocks, row_blocks = math.ceil(asked / QUERY_BLOCK) or 1, math.ceil(rows / CANDIDATE_BLOCK) or 1
    block = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = usable.where("asked").select("id", "v", block(query_blocks, 1).alias("qb"), every(row_blocks).alias("rb"))
    right = usable.select("id", "v", block(row_blocks, 2).alias("rb"), every(query_blocks).alias("qb"))

    def search(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(1, max(map(len, asked["v"])), max(map(len, rows["v"])))
        return search_block(asked["id"].to_numpy(), _columns(asked["v"], width),
                            rows["id"].to_numpy(), _columns(rows["v"], width), k)

    parts = left.groupBy("qb", "rb").cogroup(right.groupBy("qb", "rb")).applyInPandas(
        search, "query_id long, vec_id long, score long"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (parts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
