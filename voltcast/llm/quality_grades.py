"""Quality grades from an ordinal regression on hashed text.

Ratings are grades in order, from 0 up. A cumulative-link model gives every text
one position on a scale, by weights that all grades share, and cuts the scale at
ordered thresholds. From a text's position follow the probability of each grade,
its expected grade, and the probability of reaching a wanted grade, by which
documents are selected.

Features are character 1- to 3-grams, case included, and how repetitive the words
are. The model is fitted on a bounded sample of rated texts; every whole text is
scored.

Defined cases: a null text scores like an empty one; without ratings every grade
is equally likely; repeated rows get equal grades.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from voltcast.llm.hashed_text import GramHasher, SparseRows, distinctive, fit_once, labelled_sample, minimize, sigmoid

GRAMS = (1, 2, 3)
TRAINING_ROWS = 8_000
LEAST_DIFFERENCE = 6.0  # standard errors
PENALTY = 1e-4
REPETITION_LEVELS = 10


def text_features() -> Callable[[str], np.ndarray]:
    """The n-grams of a text, and levels of immediate and of overall word repetition."""
    grams = GramHasher(GRAMS, fold=False)

    def extract(text: str) -> np.ndarray:
        words = text.split()
        doubled = sum(a == b for a, b in zip(words, words[1:])) / max(len(words), 1)
        levels = np.arange(REPETITION_LEVELS) / REPETITION_LEVELS
        return np.r_[grams(text), grams.size + np.flatnonzero(doubled > levels)].astype(np.int32)

    return extract


def _size() -> int:
    return GramHasher(GRAMS).size + REPETITION_LEVELS


def fit_cumulative_link(texts: list[np.ndarray], grades: np.ndarray, levels: int) -> np.ndarray:
    """Shared weights, then ``levels - 1`` increasing thresholds."""
    size, grades = _size(), grades.astype(int)
    reach = np.array([(np.sum(grades <= k) + 1) / (len(grades) + 2) for k in range(levels - 1)]) if len(grades) else \
        np.arange(1, levels) / levels
    thresholds = np.log(reach / (1 - reach))
    gaps = np.log(np.maximum(np.diff(thresholds), 1e-2))
    # Thresholds are kept in order by learning the first one and the logarithms of the gaps.
    start = np.r_[np.zeros(size), thresholds[:1], gaps]
    cut = lambda x: np.cumsum(np.r_[x[size], np.exp(x[size + 1:])])
    if len(np.unique(grades)) < 2:
        return np.r_[start[:size], cut(start)]
    rows = SparseRows(texts, size)
    useful = np.zeros(size, bool)
    for k in range(1, levels):
        useful |= distinctive(rows, (grades >= k).astype(float), LEAST_DIFFERENCE)
    rows = rows.only(useful)
    index = np.arange(len(grades))

    def gradient(x: np.ndarray) -> np.ndarray:
        below = sigmoid(cut(x)[None, :] - rows.dot(x[:size])[:, None])  # P(grade <= k)
        below = np.c_[np.zeros(len(grades)), below, np.ones(len(grades))]
        low, high = below[index, grades], below[index, grades + 1]
        chance = np.maximum(high - low, 1e-9)
        by_position = (1 - low - high) / len(grades)
        by_cut = np.zeros((len(grades), levels + 1))
        by_cut[index, grades + 1] -= high * (1 - high) / chance
        by_cut[index, grades] += low * (1 - low) / chance
        by_cut = by_cut.sum(axis=0)[1:levels] / len(grades)
        later = np.cumsum(by_cut[::-1])[::-1]  # a gap moves every threshold after it
        return np.r_[rows.sum(by_position) + PENALTY * x[:size], later[0], later[1:] * np.exp(x[size + 1:])]

    x = minimize(gradient, start, steps=200, rate=0.05)
    return np.r_[x[:size], cut(x)]


def train(docs: DataFrame, ratings: DataFrame, levels: int, key: str = "doc_id", text: str = "text",
          rows: int = TRAINING_ROWS) -> np.ndarray:
    """The model learned from ``ratings`` (key, label), at most about ``rows`` of them."""
    return fit_once(labelled_sample(docs, ratings, key, text, rows), text_features,
                    lambda texts, grades: fit_cumulative_link(texts, grades, levels))


def grade(docs: DataFrame, model: np.ndarray, key: str = "doc_id", text: str = "text", wanted: int = 1,
          least_probability: float = 0.5) -> DataFrame:
    """``key``, ``expected_grade``, ``tail_probability`` of grade ``wanted`` or better, and ``selected``."""
    source, size = docs.select(docs[key].alias(key), docs[text].alias("text")), _size()
    weights, thresholds = model[:size], model[size:]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        extract = text_features()
        for batch in batches:
            position = np.array([weights[extract(t or "")].sum() for t in batch["text"]], float)
            above = sigmoid(position[:, None] - thresholds[None, :])  # P(grade > k)
            yield pd.DataFrame({key: batch[key], "expected_grade": above.sum(axis=1),
                                "tail_probability": above[:, wanted - 1],
                                "selected": above[:, wanted - 1] >= least_probability})

    return source.mapInPandas(run, f"`{key}` {source.schema[key].dataType.simpleString()}, expected_grade double, "
                                   "tail_probability double, selected boolean")
