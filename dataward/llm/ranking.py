"""Document quality scores learned from preference pairs (Bradley-Terry).

In each pair a text labelled good is preferred to one labelled bad.  The chance
of that preference is the logistic function of the difference between the two
scores, and a score is linear in the text's features, so the weights come from a
logistic regression on feature differences.  A quantile of the labelled texts'
scores is the threshold between good and bad.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dataward.llm.rules import STOP_WORDS
from dataward.llm.staging import staged

LEVELS = 16  # per unit of score
THRESHOLD = 0.7

_STOPS = frozenset(STOP_WORDS)
_MARKS = ("#*$%&|<>{}[]=~^\\_", "!", ".,;:?", "0123456789")


def features(text: str | None) -> list[float]:
    """Shares of kinds of words, characters and lines in a whole text; none depends on its topic."""
    words = (text or "").split()
    if not words:
        return [0.0] * 11
    n, chars = len(words), len(text)
    distinct = set(words)
    lines = [x for x in text.split("\n") if x.strip()]
    letters = sum(map(len, words))
    upper = letters and sum(map(str.isupper, words)) / n
    return [
        *(min(1.0, sum(map(text.count, marks)) / n) for marks in _MARKS),
        upper, min(2.0, letters / n / 10), sum(map(_STOPS.__contains__, words)) / n,
        # the distinct words of ordinary prose grow about as a power of its length
        min(1.5, len(distinct) / n ** 0.8), 1 - len(set(lines)) / max(1, len(lines)),
        min(1.0, 10 / n), min(1.0, letters / chars),
    ]


class QualityModel(NamedTuple):
    """Weights of the standardised features, and the score at the threshold."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float
    spread: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Scores between 0 and 1; ``THRESHOLD`` at the quantile that parts good from bad."""
        raw = (rows - self.mean) / self.scale @ self.weights
        level = np.log(THRESHOLD / (1 - THRESHOLD)) + (raw - self.cut) / self.spread
        return 1 / (1 + np.exp(-np.clip(level, -30, 30)))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> QualityModel:
    """Learn from every labelled document, each good one preferred to each bad one.

    ``labels`` has the id and ``quality`` (1 good, 0 bad); rows with a null in
    either are left out.  Without a document of each kind every text scores the
    threshold.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("_id"), F.col("quality").cast("int").alias("quality")).distinct())

    @F.pandas_udf("array<double>")
    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series([features(x) for x in texts])

    measured = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("_id"), measure(text_col).alias("x"))
    rows = staged(measured.join(known, "_id").select("quality", "x"), "labelled-features")
    k = len(features(None))
    good, bad = _levels(rows, np.zeros(k), np.zeros(k))
    n = good.counts.sum() + bad.counts.sum()
    if not len(good.counts) or not len(bad.counts):
        return QualityModel(np.zeros(k), np.ones(k), np.zeros(k), 0.0, 1.0)
    mean = (good.sums.sum(axis=0) + bad.sums.sum(axis=0)) / n
    spreads = (good.products.sum(axis=0) + bad.products.sum(axis=0)) / n - np.outer(mean, mean)
    scale = np.sqrt(np.maximum(np.diag(spreads), 0)) + 1e-3
    weights = _preferences(rows, mean, scale)
    spread = float(np.sqrt(max(weights / scale @ spreads @ (weights / scale), 0)))
    # as many labelled texts lie under the threshold as are bad
    under = min(max(round(bad.counts.sum()), 1), round(n) - 1)
    return QualityModel(mean, scale, weights, _cut(rows, mean, weights / scale, spread, under), spread / 4 + 1e-9)


class _Levels(NamedTuple):
    """Texts of one kind by level of score: their number, and the sums of their features and of the features' products."""

    counts: np.ndarray
    sums: np.ndarray
    products: np.ndarray


def _raw(mean: np.ndarray, weights: np.ndarray) -> Column:
    return sum(((F.col("x")[i] - float(m)) * float(w) for i, (m, w) in enumerate(zip(mean, weights, strict=True))), F.lit(0.0))


def _levels(rows: DataFrame, mean: np.ndarray, weights: np.ndarray) -> tuple[_Levels, _Levels]:
    """The good and the bad texts of ``rows``, summed up in at most ``60 * LEVELS`` levels each."""
    k = len(weights)
    x, upper = [F.col("x")[i] for i in range(k)], np.triu_indices(k)
    level = F.round(F.greatest(F.lit(-30.0), F.least(F.lit(30.0), _raw(mean, weights))) * LEVELS).cast("int")
    found = rows.groupBy("quality", level.alias("level")).agg(
        F.count(F.lit(1)).cast("double"), *[F.sum(c) for c in x],
        *[F.sum(x[i] * x[j]) for i, j in zip(*upper, strict=True)]).orderBy("quality", "level").collect()
    kinds = []
    for kind in (1, 0):
        table = np.array([r[2:] for r in found if r[0] == kind]).reshape(-1, 1 + k + len(upper[0]))
        products = np.zeros((len(table), k, k))
        products[:, *upper] = products[:, *upper[::-1]] = table[:, 1 + k:]
        kinds.append(_Levels(table[:, 0], table[:, 1:1 + k], products))
    return kinds[0], kinds[1]


def _preferences(rows: DataFrame, mean: np.ndarray, scale: np.ndarray, penalty: float = 1e-3,
                 rounds: int = 30) -> np.ndarray:
    """Weights under which each good text most likely beats each bad one (Newton's method, ridge penalty).

    Texts of one level count with their mean score, so a round reads every text once and still weighs all pairs.
    """
    weights = np.zeros(len(scale))
    for _ in range(rounds):
        good, bad = _levels(rows, mean, weights / scale)
        (n, xs, xx), (m, ys, yy) = ((c, s / scale, q / np.outer(scale, scale)) for c, s, q in (good, bad))
        ahead = (xs @ weights / n)[:, None] - (ys @ weights / m)[None, :]
        p = 1 / (1 + np.exp(-np.clip(ahead, -30, 30)))
        pairs = n.sum() * m.sum()
        slope = (xs.T @ ((1 - p) @ m) - ys.T @ (n @ (1 - p))) / pairs - penalty * weights
        unsure = p * (1 - p)
        cross = xs.T @ unsure @ ys
        curve = np.tensordot(unsure @ m, xx, 1) + np.tensordot(n @ unsure, yy, 1) - cross - cross.T
        step = np.linalg.solve(curve / pairs + penalty * np.eye(len(weights)), slope)
        weights += step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _cut(rows: DataFrame, mean: np.ndarray, weights: np.ndarray, spread: float, under: int) -> float:
    """The score with ``under`` of all texts below it, to a thousandth of the scores' ``spread``."""
    step = F.greatest(F.lit(-50.0), F.least(F.lit(50.0), F.col("raw") / (spread + 1e-9)))
    steps = (rows.select(_raw(mean, weights).alias("raw")).groupBy(F.round(step * 1000).alias("step"))
             .agg(F.count(F.lit(1)), F.min("raw"), F.max("raw")).orderBy("step").collect())
    ends = np.cumsum([r[1] for r in steps])
    low, high = (steps[int(np.searchsorted(ends, place))] for place in (under, under + 1))
    return float(low[3] + high[2]) / 2


def quality_score(model: QualityModel) -> Callable[[Column], Column]:
    """A column function giving the score of a text; a text without words scores 0."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if not len(texts):
            return pd.Series([], dtype="float64")
        found = model.scores(np.array([features(x) for x in texts]))
        return pd.Series(np.where([bool(x and x.strip()) for x in texts], found, 0.0))

    return score
