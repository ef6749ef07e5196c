"""Text quality as a generalised additive model with pairwise interactions.

The score is the logistic of a sum of table look-ups: one table for the bins of
each feature and one for each chosen pair of features. Boosting goes round the
features in turn; each step fits a tree of two splits to what is left to explain
and adds a small part of it to that feature's table. Then the pairs whose tables
would explain most of the rest are boosted the same way. Scoring adds the looked-up
values of whole columns at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bins(features: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(c, features[:, k], "right") for k, c in enumerate(cuts)], 1)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _split(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, int]:
    """The best place to cut a row of bins in two, and what the cut gains."""
    left_g, left_w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
    all_g, all_w = gradient.sum(), weight.sum()
    gain = (left_g**2 / (left_w + smooth) + (all_g - left_g) ** 2 / (all_w - left_w + smooth)
            - all_g**2 / (all_w + smooth))
    best = int(np.argmax(gain)) if len(gain) else 0
    return (float(gain[best]), best + 1) if len(gain) else (0.0, 0)


def _tree(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> np.ndarray:
    """A table of steps from two successive splits."""
    _, first = _split(gradient, weight, smooth)
    parts = [slice(0, first), slice(first, len(gradient))]
    gains = [_split(gradient[p], weight[p], smooth) for p in parts]
    side = int(gains[1][0] > gains[0][0])
    at = parts[side].start + gains[side][1]
    out = np.zeros(len(gradient))
    edges = sorted({0, first, at, len(gradient)})
    for a, b in zip(edges, edges[1:], strict=False):
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + smooth)
    return out


def _grid(gradient: np.ndarray, weight: np.ndarray, smooth: float) -> tuple[float, np.ndarray]:
    """The best cut into four quarters of a table of two features."""
    def corners(x: np.ndarray) -> list[np.ndarray]:
        low = x.cumsum(0).cumsum(1)
        a, b, c, d = low[:-1, :-1], low[:-1, -1:], low[-1:, :-1], low[-1, -1]
        return [a, b - a, c - a, d - b - c + a]

    g, w = corners(gradient), corners(weight)
    gain = sum(x**2 / (y + smooth) for x, y in zip(g, w, strict=True))
    out = np.zeros_like(gradient)
    if not gain.size:
        return 0.0, out
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    value = [x[i, j] / (y[i, j] + smooth) for x, y in zip(g, w, strict=True)]
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Tables of a fitted model; `scores` adds them up."""

    cuts: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    @classmethod
    def fit(cls, features: np.ndarray, label: np.ndarray, bins: int = 32, pair_bins: int = 8, cycles: int = 150,
            n_pairs: int = 6, rate: float = 0.1, smooth: float = 5.0) -> AdditiveModel:
        """Learn from rows of features and labels of 0 and 1; without rows every score is one half."""
        def cut(n: int) -> list[np.ndarray]:
            if not len(features):
                return [np.empty(0)] * features.shape[1]
            return [np.unique(np.quantile(f, np.arange(1, n) / n)) for f in features.T]

        fine, coarse = cut(bins), cut(pair_bins)
        at, pair_at = _bins(features, fine), _bins(features, coarse)
        share = (label.sum() + 0.5) / (len(label) + 1)
        start = float(np.log(share / (1 - share)))
        total = np.full(len(label), start)
        tables = [np.zeros(len(c) + 1) for c in fine]
        for _ in range(cycles):
            for k, table in enumerate(tables):
                chance = _sigmoid(total)
                step = rate * _tree(np.bincount(at[:, k], label - chance, len(table)),
                                    np.bincount(at[:, k], chance * (1 - chance), len(table)), smooth)
                table += step
                total += step[at[:, k]]

        def of_pair(i: int, j: int) -> tuple[float, np.ndarray, np.ndarray]:
            shape = len(coarse[i]) + 1, len(coarse[j]) + 1
            place, chance = pair_at[:, i] * shape[1] + pair_at[:, j], _sigmoid(total)
            gain, step = _grid(np.bincount(place, label - chance, shape[0] * shape[1]).reshape(shape),
                               np.bincount(place, chance * (1 - chance), shape[0] * shape[1]).reshape(shape), smooth)
            return gain, step, place

        ordered = sorted(combinations(range(len(tables)), 2), key=lambda p: -of_pair(*p)[0])[:n_pairs]
        pairs = {p: np.zeros((len(coarse[p[0]]) + 1, len(coarse[p[1]]) + 1)) for p in ordered}
        for _ in range(cycles):
            for p, table in pairs.items():
                _, step, place = of_pair(*p)
                table += rate * step
                total += rate * step.ravel()[place]
        return cls(fine, coarse, start, tables, pairs)

    def scores(self, features: np.ndarray) -> np.ndarray:
        at, pair_at = _bins(features, self.cuts), _bins(features, self.coarse)
        total = self.start + sum(table[at[:, k]] for k, table in enumerate(self.tables))
        return _sigmoid(total + sum(table[pair_at[:, i], pair_at[:, j]] for (i, j), table in self.pairs.items()))


def fit_quality(features: DataFrame, labels: DataFrame, learn: Column, key: str = "doc_id", label: str = "quality",
                most_rows: int = 50_000) -> AdditiveModel:
    """Fit the model to the labelled rows for which `learn` holds.

    At most `most_rows` rows are used, those with the smallest hashes of the key,
    which is a fixed random choice. Rows with a NULL label are left out.
    """
    rows = (features.join(labels.where(F.col(label).isNotNull() & learn).select(key, F.col(label).alias("label")), key)
            .orderBy(F.xxhash64(key), key).limit(most_rows).select("features", "label").toArrow())
    width = len(features.first()["features"]) if not features.isEmpty() else 0
    found = rows["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, max(width, 1))
    return AdditiveModel.fit(found.astype(float), rows["label"].to_numpy().astype(float))


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add `score`, from 0 to 1, to rows with `features`."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.stack(rows.to_numpy()).astype(float)) if len(rows) else [], dtype=float)

    return features.withColumn("score", score("features"))
