"""Hashed character n-grams and the fitting of linear text models on them.

Models are fitted on a bounded sample of labelled texts, in one task; scoring
runs over Arrow batches of the whole corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 18


class GramHasher:
    """The distinct hashed n-grams of a text's characters, in lower case if ``fold``."""

    def __init__(self, orders: Sequence[int], fold: bool = True, bits: int = BITS):
        self.orders, self.fold, self.size = orders, fold, 1 << bits
        self._last = np.zeros(self.size, np.int32)  # where each hash was last seen

    def distinct(self, hashes: np.ndarray) -> np.ndarray:
        at = np.arange(len(hashes), dtype=np.int32)
        self._last[hashes] = at
        return hashes[self._last[hashes] == at]

    def __call__(self, text: str) -> np.ndarray:
        text = text.lower() if self.fold else text
        chars = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
        found = []
        for n in self.orders:
            if len(chars) >= n:
                rolled = np.full(len(chars) - n + 1, n, np.uint32)
                for i in range(n):
                    rolled = (rolled ^ chars[i:len(chars) - n + 1 + i]) * np.uint32(0x9E3779B1)
                    rolled ^= rolled >> np.uint32(15)
                found.append(rolled % np.uint32(self.size))
        return self.distinct(np.concatenate(found).astype(np.int32)) if found else np.zeros(0, np.int32)


class SparseRows:
    """Rows of 0/1 features with equal weight within a row, kept as one list of feature numbers."""

    def __init__(self, rows: Iterable[np.ndarray], size: int):
        rows = [np.asarray(r, np.int32) for r in rows]
        self.lengths = np.array([len(r) for r in rows])
        self.features = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        self.row = np.repeat(np.arange(len(rows), dtype=np.int32), self.lengths)
        self.size = size

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.features], minlength=len(self.lengths))

    def only(self, wanted: np.ndarray) -> SparseRows:
        """The same rows with no more than the ``wanted`` features."""
        keep = wanted[self.features]
        rows = np.split(self.features[keep], np.cumsum(np.bincount(self.row[keep], minlength=len(self.lengths)))[:-1])
        return SparseRows(rows if len(self.lengths) else [], self.size)

    def sum(self, per_row: np.ndarray) -> np.ndarray:
        """Sum of ``per_row`` over the rows that have each feature."""
        return np.bincount(self.features, per_row[self.row], minlength=self.size)


def minimize(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, steps: int = 150,
             rate: float = 0.05) -> np.ndarray:
    """Full-batch gradient descent with per-coordinate step sizes (Adam), the rate falling to zero."""
    x, mean, square = start.copy(), np.zeros_like(start), np.zeros_like(start)
    for step in range(1, steps + 1):
        g = gradient(x)
        mean = 0.9 * mean + 0.1 * g
        square = 0.99 * square + 0.01 * g * g
        scale = np.sqrt(square / (1 - 0.99**step)) + 1e-8
        x -= rate * (1 - step / (steps + 1)) * mean / (1 - 0.9**step) / scale
    return x


def distinctive(rows: SparseRows, positive: np.ndarray, least: float) -> np.ndarray:
    """Which features' shares differ between positive and other rows by at least ``least`` standard errors."""
    ones, zeros = max(positive.sum(), 1.0), max((1 - positive).sum(), 1.0)
    in_ones, in_zeros = rows.sum(positive), rows.sum(1 - positive)
    share = (in_ones + in_zeros) / (ones + zeros)
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros)) + 1e-12
    return np.abs(in_ones / ones - in_zeros / zeros) >= least * error


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(np.asarray(x) / 2))


def labelled_sample(docs: DataFrame, labels: DataFrame, key: str, text: str, rows: int, seed: int = 5) -> DataFrame:
    """``text`` and ``label`` of about ``rows`` labelled documents, chosen by a hash of their key.

    ``labels`` has columns ``key`` and ``label``. The chosen labels are few by
    construction, so they are broadcast and the documents stay where they are.
    Null labels and labels without a document teach nothing.
    """
    usable = labels.where("label is not null and key is not null")
    share = rows / max(usable.count(), 1)
    if share < 1:
        usable = usable.where(F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(docs[key].alias("doc_key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    return texts.join(F.broadcast(usable), F.col("doc_key") == F.col("key")).select("doc_key", "text", "label")


def fit_once(sample: DataFrame, features: Callable[[], Callable[[str], np.ndarray]],
             fit: Callable[[list[np.ndarray], np.ndarray], np.ndarray]) -> np.ndarray:
    """The parameters that ``fit`` finds for the bounded ``sample``.

    Texts become feature numbers where they are read; one task then fits the
    model and returns its non-zero parameters.
    """

    def featurize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extract = features()
        for batch in batches:
            yield pd.DataFrame({"key": batch["doc_key"].astype(str), "features": [extract(t) for t in batch["text"]],
                                "label": batch["label"].astype(float)})

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", kind="stable")  # the same order, and so the same model, on every run
        found = fit(list(group["features"]), group["label"].to_numpy())
        at = np.flatnonzero(found)
        return pd.DataFrame({"at": np.append(at, len(found)), "value": np.append(found[at], 0.0)})

    numbers = sample.mapInPandas(featurize, "key string, features array<int>, label double")
    model = numbers.groupBy().applyInPandas(learn, "at long, value double").toPandas()
    if not len(model):
        return fit([], np.zeros(0))
    parameters = np.zeros(int(model["at"].max()))
    model = model[model["at"] < len(parameters)]
    parameters[model["at"]] = model["value"]
    return parameters
