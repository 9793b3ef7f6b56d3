"""Text quality by naive-Bayes support vectors (Wang and Manning, 2012).

A text is the set of its word n-grams.  Each n-gram's indicator is scaled by
the logarithm of how much more often good texts hold it than bad ones; a linear
hinge-loss model over the scaled indicators is fitted by dual coordinate
descent (Hsieh et al., 2008) and its margins are turned into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKENS = regex.compile(r"\w+|[^\w\s]+")
#: Stands for a word that repeats the one before it, so that stuttering text has n-grams in common.
AGAIN = "="


def ngrams(text: str | None) -> set[str | tuple[str, str]]:
    """Words, runs of symbols and pairs of neighbours that occur in a text."""
    tokens = TOKENS.findall(text or "")
    tokens = tokens[:1] + [AGAIN if b == a else b for a, b in zip(tokens, tokens[1:])]
    return {*tokens, *zip(tokens, tokens[1:])}


@dataclass
class QualityModel:
    """``weights`` by n-gram; ``slope`` and ``offset`` turn a margin into a probability."""

    weights: dict[str | tuple[str, str], float]
    bias: float
    slope: float
    offset: float

    def margin(self, text: str | None) -> float:
        return self.bias + sum(map(self.weights.__getitem__, ngrams(text) & self.weights.keys()))

    def score(self, text: Column) -> Column:
        """The probability that a text is good; texts without a known n-gram get that of an empty one."""
        @F.pandas_udf("double")
        def of(texts: pd.Series) -> pd.Series:
            margins = np.fromiter(map(self.margin, texts), float, len(texts))
            return pd.Series(1 / (1 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500))))
        return of(text)


def dual_coordinate_descent(rows: list[np.ndarray], values: np.ndarray, signs: np.ndarray, cost: np.ndarray,
                            passes: int = 20, seed: int = 0) -> np.ndarray:
    """Weights of the L1-loss support vector machine over sparse rows.

    ``rows[i]`` lists the features of example i, ``values`` holds the value that
    a feature has wherever it occurs, ``signs`` are the classes as -1 and 1 and
    ``cost`` bounds each example's dual variable.
    """
    weights, dual = np.zeros(len(values)), np.zeros(len(rows))
    lengths = np.array([np.dot(values[r], values[r]) for r in rows])
    random = np.random.default_rng(seed)
    for _ in range(passes):
        moved = 0.0
        for i in random.permutation(np.flatnonzero(lengths)):
            row = rows[i]
            slope = signs[i] * np.dot(weights[row], values[row]) - 1
            step = min(max(dual[i] - slope / lengths[i], 0.0), cost[i]) - dual[i]
            if step:
                dual[i] += step
                weights[row] += step * signs[i] * values[row]
                moved = max(moved, abs(step))
        if moved < 1e-4:
            break
    return weights


def _sigmoid(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Platt's slope and offset, by Newton's method on smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    inputs, found = np.stack([margins, np.ones_like(margins)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ found, -30, 30)))
        curve = (inputs * (p * (1 - p))[:, None]).T @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, inputs.T @ (target - p) - 1e-3 * found)
        found += np.clip(step, -5, 5)
    return max(float(found[0]), 0.0), float(found[1])


def fit_quality_model(sample: DataFrame, min_docs: int = 5, smoothing: float = 1.0) -> QualityModel:
    """Fit on ``sample(text, label)``, whose size the caller bounds; label 1 is good.

    N-grams of fewer than ``min_docs`` texts are not used.  A fifth of the texts
    is kept out of the fit to set the probabilities.  If a class has no
    examples, every text gets the smoothed share of label 1.
    """
    def kept(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "grams": [
                [g if isinstance(g, str) else " ".join(g) for g in ngrams(t)] for t in batch["text"]]})

    grams = sample.mapInPandas(kept, "label int, grams array<string>")
    counts = (grams.select("label", F.explode("grams").alias("gram")).groupBy("gram")
              .agg(F.sum("label").alias("good"), F.count("*").alias("n")).where(F.col("n") >= min_docs).toPandas())
    place = {g: i for i, g in enumerate(counts["gram"])}

    def known(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "grams": [
                sorted(place[g] for g in row if g in place) for row in batch["grams"]]})

    table = grams.mapInPandas(known, "label int, grams array<int>").toPandas()
    good = table["label"].to_numpy() == 1
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel({}, 0.0, 0.0, float(np.log(share / (1 - share))))

    in_good, in_bad = counts["good"].to_numpy() + smoothing, (counts["n"] - counts["good"]).to_numpy() + smoothing
    ratios = np.log(in_good / (good.sum() + 2 * smoothing)) - np.log(in_bad / ((~good).sum() + 2 * smoothing))
    values = np.append(ratios, 1.0)  # the last feature is the bias, which every text has
    rows = [np.append(np.asarray(r, np.int64), len(ratios)) for r in table["grams"]]
    held = np.arange(len(rows)) % 5 == 4
    if not (good[held].any() and (~good)[held].any() and good[~held].any() and (~good)[~held].any()):
        held[:] = False  # too few rows to spare any
    cost = np.where(good, len(good) / good.sum(), len(good) / (~good).sum()) / 2
    used = np.flatnonzero(~held)
    weights = dual_coordinate_descent([rows[i] for i in used], values, np.where(good[used], 1.0, -1.0), cost[used])
    weights *= values
    margins = np.array([weights[r].sum() for r in rows])
    judged = held if held.any() else ~held
    slope, offset = _sigmoid(margins[judged], good[judged])
    pair = lambda gram: tuple(gram.split(" ")) if " " in gram else gram
    return QualityModel({pair(g): w for g, w in zip(counts["gram"], weights.tolist()) if w}, float(weights[-1]), slope, offset)
