"""Whitening of embeddings from exact integer moments.

Components become integers on a grid. For the covariance, each block of vectors is
bit-sliced: a dimension's values, less the block's smallest one, are cut into bit
planes, and each plane is packed across rows into 64-bit words. The cross-product
of two dimensions is the sum over their plane pairs of the number of common bits,
times the planes' weights. Blocks, tasks and the centring add up integers only, so
the covariance is exact before it is rounded once, for the eigenvectors.

Equal vectors count once in the moments, so mass copies do not tilt them, and every
usable row is whitened.

Defined cases: vectors that are null or hold null, NaN, infinite or huge (2^56 and
more) entries take no part; shorter vectors count as padded with zeros; a component
without variance has null whitened values and is left out of the identity error;
repeated rows come back once each; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltcast.llm.common import stored

SCALE, OFFSET = 64, 1_000_000
# Share of the largest eigenvalue below which a component has no variance but rounding.
NO_VARIANCE = 1e-13
_EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """Mean (``sums`` / ``n``) and scaled components; ``directions`` has one column per component."""

    n: int
    sums: list[int]
    variances: np.ndarray
    explained: np.ndarray
    directions: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened values of grid vectors, one column per component; NaN where a component has no variance."""
        base = [s // self.n for s in self.sums]  # subtracted as integers, so large offsets cost no digits
        rest = np.array([(s - self.n * b) / self.n for s, b in zip(self.sums, base)])
        with np.errstate(divide="ignore", invalid="ignore"):
            return ((rows - np.array(base, np.int64)) - rest) @ self.directions / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int]:
        """Sum over dimensions of ``(n * x - sum)^2``, exactly."""
        span = self.n * (2 * int(np.abs(rows).max(initial=0)) + 1)
        far = self.n * rows.astype(object) - self.sums if span >= 2**62 else self.n * rows - np.array(self.sums, np.int64)
        if int(np.abs(far).max(initial=0)) ** 2 * far.shape[1] >= 2**63:
            far = far.astype(object)
        return [int(v) for v in (far * far).sum(axis=1)]


def grid_vector(vector: Column, width: Column | int, scale: int = SCALE, offset: int = OFFSET) -> Column:
    """Entries as ``floor(scale * x) + offset``, padded to ``width``; null for a vector that takes no part."""
    usable = F.coalesce(F.forall(vector, lambda x: F.abs(x.cast("double")) < 2.0**56), F.lit(False))
    padded = F.concat(vector.cast("array<double>"), F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector)))
    return F.when(usable, F.transform(padded, lambda x: F.floor(x * scale) + offset))


def bit_planes(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed bit planes of non-negative values (one row per dimension), with each plane's dimension and bit."""
    bits = [int(top).bit_length() for top in columns.max(axis=1)]
    dimension = np.repeat(np.arange(len(columns)), bits)
    bit = np.concatenate([np.arange(b) for b in bits]).astype(np.int64)
    packed = np.zeros((len(bit), -(-columns.shape[1] // 64) * 8), np.uint8)
    for plane, (d, b) in enumerate(zip(dimension, bit)):
        row = np.packbits((columns[d] >> b) & 1 == 1)
        packed[plane, :len(row)] = row
    return packed.view(np.uint64), dimension, bit


def block_moments(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns, with a column of ones put first."""
    count, width = rows.shape
    least = rows.min(axis=0)
    planes, dimension, bit = bit_planes(np.ascontiguousarray((rows - least).T))
    common = np.array([np.bitwise_count(plane & planes).sum(axis=1, dtype=np.int64) for plane in planes])
    common = common.reshape(len(planes), len(planes)).astype(object)
    weight = np.array([1 << int(b) for b in bit], object)
    of_dimension = [np.flatnonzero(dimension == d) for d in range(width)]
    by_row = np.array([(weight[p, None] * common[p]).sum(axis=0) if len(p) else weight * 0 for p in of_dimension])
    shifted = np.array([(by_row[:, p] * weight[p]).sum(axis=1) if len(p) else np.zeros(width, object) for p in of_dimension])
    sums = np.array([(weight[p] * common[p, p]).sum() if len(p) else 0 for p in of_dimension], object)
    least = least.astype(object)
    moments = np.zeros((width + 1, width + 1), object)
    moments[0, 0] = count
    moments[0, 1:] = moments[1:, 0] = sums + count * least
    moments[1:, 1:] = shifted + np.outer(least, sums) + np.outer(sums, least) + count * np.outer(least, least)
    return moments


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(vectors: DataFrame, moments, kind: pa.DataType) -> DataFrame:
    """``moments`` of every block of vectors, added up by matrix place (i, j)."""
    spark_kind = "decimal(38,0)" if kind == _EXACT else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + moments(_matrix(batch.column(0)))
        if not isinstance(total, int):
            i, j = np.indices(total.shape, np.int32)
            values = [Decimal(v) for v in total.ravel()] if kind == _EXACT else total.ravel()
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(values, kind)], ["i", "j", "value"])

    return vectors.mapInArrow(run, f"i int, j int, value {spark_kind}").groupBy("i", "j").agg(F.sum("value").alias("value"))


def _collected(sums: DataFrame, kind: type) -> np.ndarray:
    """A matrix of moments on the driver; its size depends on the vectors' width alone."""
    cells = sums.collect()
    size = max((cell.i for cell in cells), default=-1) + 1
    matrix = np.zeros((size, size), kind)
    for cell in cells:
        matrix[cell.i, cell.j] = kind(cell.value) if kind is float else int(cell.value)
    return matrix


def fit(vectors: DataFrame, components: int) -> Whitening | None:
    """Whitening of the grid vectors in the only column of ``vectors``; None without vectors."""
    moments = _collected(_summed(vectors, block_moments, _EXACT), object)
    if not len(moments) or len(moments) == 1:
        return None
    n, sums = moments[0, 0], moments[0, 1:]
    centred = n * moments[1:, 1:] - np.outer(sums, sums)
    covariance = np.array([[value / (n * n) for value in row] for row in centred], float)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components].copy(), directions[:, ::-1][:, :components]
    trace = sum(centred.diagonal()) / (n * n)
    variances[variances <= NO_VARIANCE * max(variances.max(), 0)] = np.nan
    explained = np.nan_to_num(variances) / trace if trace else np.zeros(len(variances))
    return Whitening(n, list(sums), variances, explained, directions)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest deviation from the identity of the covariance of the whitened ``vectors``, as measured over them."""
    def moments(rows: np.ndarray) -> np.ndarray:
        values = np.c_[np.ones(len(rows)), model.apply(rows)]
        return values.T @ values

    total = _collected(_summed(vectors, moments, pa.float64()), float) / model.n
    error = total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(len(total) - 1)
    return float(np.nanmax(np.abs(error))) if not np.isnan(error).all() else 0.0


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16) -> DataFrame:
    """Every usable row whitened along the ``components`` directions of most variance.

    Returns ``key``, ``deviation`` (squared distance from the mean on the grid,
    times n², exact) and the arrays ``whitened`` and ``explained``, one entry per
    component, with ``n`` (distinct vectors fitted) and ``identity_error``.
    """
    width = vectors.agg(F.max(F.size(vectors[vector]))).first()[0] or 0
    rows = vectors.select(vectors[key].alias(key), grid_vector(vectors[vector], width).alias("x")).where("x is not null")
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    kind = rows.schema[0].dataType.simpleString()
    schema = f"`{key}` {kind}, deviation decimal(38,0), whitened array<double>"
    if model is None:
        found = rows.where("false").select(key, F.lit(0).cast("decimal(38,0)").alias("deviation"),
                                           F.array(F.lit(0.0)).alias("whitened"))
        return found.select("*", F.col("whitened").alias("explained"), F.lit(0).cast("long").alias("n"),
                            F.lit(0.0).alias("identity_error"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grid = _matrix(batch.column(1))
            values = model.apply(grid)
            flat = pa.array(values.ravel(), from_pandas=True)  # NaN becomes null
            bounds = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(Decimal, model.deviations(grid)), _EXACT), pa.ListArray.from_arrays(bounds, flat)],
                [key, "deviation", "whitened"])

    return rows.mapInArrow(run, schema).select(
        "*", F.lit([float(e) for e in model.explained]).alias("explained"), F.lit(model.n).cast("long").alias("n"),
        F.lit(identity_error(distinct, model)).alias("identity_error"))
