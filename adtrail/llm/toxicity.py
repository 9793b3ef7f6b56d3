"""Severity of toxic language by cumulative-link ordinal regression.

Severity comes in ordered grades.  One weight vector over sparse text features
is shared by all thresholds between grades: the chance of staying at or below
grade k is ``sigmoid(threshold[k] - evidence)``.  The result is the expected
grade, with the most likely side of the first threshold as the verdict.

Features are words and the first letters of words, so inflected and compound
forms of an abusive stem count too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = regex.compile(r"[^\W\d_]+")
STEMS = (4, 5, 6, 7)


def features(words: Iterable[str]) -> Iterator[str]:
    """Each word and its stems, which end in a hyphen."""
    for word in words:
        yield word
        for size in STEMS:
            if len(word) >= size:
                yield word[:size] + "-"


class WordEvidence(dict[str, float]):
    """What one word adds to the evidence: the weights of the word and of its stems."""

    LIMIT = 400_000

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __reduce__(self):
        return WordEvidence, (self.weights,)

    def __missing__(self, word: str) -> float:
        if len(self) >= self.LIMIT:
            self.clear()
        self[word] = total = sum(self.weights.get(f, 0.0) for f in features([word]))
        return total


@dataclass
class SeverityModel:
    """Weights of the features and the rising thresholds between the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def severity(self, text: Column) -> Column:
        """Struct of ``expected_severity`` (0 to the highest grade) and ``toxic_probability`` (any grade above 0).

        Null and empty texts hold no evidence.
        """
        evidence = WordEvidence(self.weights)

        @F.pandas_udf("expected_severity double, toxic_probability double")
        def of(texts: pd.Series) -> pd.DataFrame:
            found = np.fromiter((sum(map(evidence.__getitem__, set(WORDS.findall((t or "").lower())))) for t in texts),
                                float, len(texts))
            above = 1 - _sigmoid(self.thresholds[None, :] - found[:, None])
            return pd.DataFrame({"expected_severity": above.sum(axis=1), "toxic_probability": above[:, 0]})
        return of(text)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_cumulative_link(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, grades: np.ndarray, n_columns: int,
                        penalty: float = 1e-3, steps: int = 600, rate: float = 0.05) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the proportional-odds model, by gradient ascent with Adam's step sizes.

    The examples are given by their non-zero entries.  Weights are kept at zero
    or above: a feature can only add to the severity of a text.
    """
    top = int(grades.max())
    # Thresholds are the first one and the logarithms of the gaps above it, so they always rise.
    state = np.concatenate([np.zeros(n_columns), [1.0], np.zeros(top - 1)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        weights, first, gaps = state[:n_columns], state[n_columns], np.exp(state[n_columns + 1:])
        edges = np.concatenate([[-np.inf], first + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
        evidence = np.bincount(rows, weights[columns] * values, len(grades))
        upper, lower = _sigmoid(edges[grades + 1] - evidence), _sigmoid(edges[grades] - evidence)
        chance = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        d_edges = np.bincount(grades, d_upper, top + 1)[:top] - np.bincount(grades, d_lower, top + 1)[1:]
        slope = np.concatenate([
            np.bincount(columns, ((d_lower - d_upper)[rows]) * values, n_columns) - penalty * len(grades) * weights,
            [d_edges.sum()], gaps * np.cumsum(d_edges[::-1])[::-1][1:]]) / len(grades)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope ** 2
        state += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        np.maximum(state[:n_columns], 0, out=state[:n_columns])
    return state[:n_columns], edges[1:-1]


def fit_severity_model(sample: DataFrame, min_docs: int = 5, min_ratio: float = 15.0) -> SeverityModel:
    """Fit on ``sample(text, label)``, whose size the caller bounds; label 1 is toxic.

    Features of at least ``min_docs`` texts are used if toxic texts hold them at
    least ``min_ratio`` times as often as others.  As the labels only tell toxic
    from harmless, toxic texts with more such words than the median toxic text
    make up the higher of two grades.  Without examples of both labels, or
    without features that tell them apart, every text is harmless.
    """
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for label, part in batch.groupby("label"):
                total = Counter(f for t in part["text"] for f in set(features(set(WORDS.findall((t or "").lower())))))
                yield pd.DataFrame({"label": label, "feature": total.keys(), "n": total.values()})

    sizes = dict(sample.groupBy("label").count().collect())
    harmless = SeverityModel({}, np.array([30.0, 60.0]))
    if not (sizes.get(0) and sizes.get(1)):
        return harmless
    toxic, other = (F.sum(F.when(F.col("label") == value, F.col("n")).otherwise(0)) for value in (1, 0))
    chosen = (sample.mapInPandas(counted, "label int, feature string, n long")
              .groupBy("feature").agg(toxic.alias("toxic"), other.alias("other"))
              .where(F.col("toxic") + F.col("other") >= min_docs)
              .where(F.col("toxic") / sizes[1] >= min_ratio * (F.col("other") + 1) / sizes[0])
              .orderBy("feature").toPandas())
    place = {f: i for i, f in enumerate(chosen["feature"])}

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [[place[f] for f in features(set(WORDS.findall((t or "").lower()))) if f in place] for t in batch["text"]]
            yield pd.DataFrame({"label": batch["label"], "places": found})

    table = sample.mapInPandas(placed, "label int, places array<int>").toPandas()
    if not place:
        return harmless
    sizes = table["places"].map(len).to_numpy()
    toxic = table["label"].to_numpy() == 1
    grades = toxic.astype(np.int64) + (toxic & (sizes > np.median(sizes[toxic])))
    if grades.max() < 2:
        grades[np.flatnonzero(toxic)[0]] = 2  # all toxic texts alike
    rows, columns = np.repeat(np.arange(len(table)), sizes), np.concatenate(table["places"].to_numpy()).astype(np.int64)
    weights, thresholds = fit_cumulative_link(rows, columns, np.ones(len(columns)), grades, len(place))
    return SeverityModel({f: w for f, w in zip(chosen["feature"], weights.tolist()) if w > 1e-6}, thresholds)
