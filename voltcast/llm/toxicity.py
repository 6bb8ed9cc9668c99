"""Toxicity scores from a linear classifier on character n-grams.

A text is the set of its character 4- and 5-grams. Each feature is scaled by the
log ratio of its naive Bayes counts in toxic and other texts, which tells the
linear model how much the feature separates the classes before it learns how
much to trust it. Features that occur about as often in both classes are left
out. The model is fitted on a bounded sample of labelled texts; every whole text
is scored.

Defined cases: a null text scores like an empty one; without labels, or with
labels of one class only, every text gets the smoothed share of that class;
repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from voltcast.llm.hashed_text import GramHasher, SparseRows, distinctive, fit_once, labelled_sample, minimize, sigmoid

GRAMS = (4, 5)
THRESHOLD = 0.3
TRAINING_ROWS = 8_000
LEAST_DIFFERENCE = 4.0  # standard errors
PENALTY = 1e-4


def fit_scaled_classifier(texts: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Weights per feature with the log-count ratios multiplied in, and the intercept last."""
    size = GramHasher(GRAMS).size
    base = (toxic.sum() + 1) / (len(toxic) + 2)
    start = np.append(np.zeros(size), np.log(base / (1 - base)))
    if len(np.unique(toxic)) < 2:
        return start
    rows = SparseRows(texts, size)
    useful = distinctive(rows, toxic, LEAST_DIFFERENCE)
    in_toxic, in_others = rows.sum(toxic) + 1, rows.sum(1 - toxic) + 1
    ratio = np.where(useful, np.log((in_toxic / (toxic.sum() + 1)) / (in_others / ((1 - toxic).sum() + 1))), 0.0)
    rows = rows.only(useful)

    def gradient(w: np.ndarray) -> np.ndarray:
        error = (sigmoid(rows.dot(w[:-1] * ratio) + w[-1]) - toxic) / len(toxic)
        return np.append(rows.sum(error) * ratio + PENALTY * w[:-1], error.sum())

    w = minimize(gradient, start, steps=300, rate=0.1)
    return np.append(w[:-1] * ratio, w[-1])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> np.ndarray:
    """The model learned from ``labels`` (key, label), at most about ``rows`` of them."""
    return fit_once(labelled_sample(docs, labels, key, text, rows), lambda: GramHasher(GRAMS), fit_scaled_classifier)


def score(docs: DataFrame, model: np.ndarray, key: str = "doc_id", text: str = "text",
          threshold: float = THRESHOLD) -> DataFrame:
    """``key``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on) of every document."""
    source = docs.select(docs[key].alias(key), docs[text].alias("text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams = GramHasher(GRAMS)
        for batch in batches:
            scores = sigmoid(np.array([model[grams(t or "")].sum() + model[-1] for t in batch["text"]], float))
            yield pd.DataFrame({key: batch[key], "score": scores, "predicted": (scores >= threshold).astype(np.int32)})

    return source.mapInPandas(run, f"`{key}` {source.schema[key].dataType.simpleString()}, score double, predicted int")
