"""Score text quality by regularised quadratic discriminant analysis of document statistics.

A text is described by a few transformed statistics: lengths, shares of
character kinds, and how much its words repeat. Each label's texts get a
normal density whose covariance is shrunk towards its diagonal and
towards the covariance of all texts. The score compares the two
densities; their Cholesky factors are inverted once, when the model is
fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.llm.labelled import labelled_sample
from chorus.llm.words import WordHasher, shingles, text_bytes

SENT_ROWS = 2_000


def _kinds() -> np.ndarray:
    """The kind of every byte: 1 lower case, 2 upper case, 3 digit, 4 stop or comma, 5 other sign, 6 line end, 7 part of a longer character."""
    kind = np.zeros(256, np.uint8)
    kind[33:127], kind[97:123], kind[65:91], kind[48:58] = 5, 1, 2, 3
    kind[[44, 46]], kind[10], kind[128:] = 4, 6, 7
    return kind


def _repeats(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each text, how many of its values equal an earlier one."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    order = np.lexsort((values, text))
    v, t = values[order], text[order]
    same = (v[1:] == v[:-1]) & (t[1:] == t[:-1])
    return np.bincount(t[1:][same], minlength=len(at) - 1)


def statistics(texts: pa.Array, hasher: WordHasher) -> np.ndarray:
    """One row of transformed statistics for each text, the whole text counted; null counts as empty."""
    raw, offsets = text_bytes(texts)
    words, at = hasher(raw, offsets)
    runs, runs_at = shingles(words, at, 4)
    rows, kind = len(texts), _kinds()
    n_bytes, n_words = np.diff(offsets), np.diff(at)
    counts = np.zeros((rows, 8))
    filled = np.flatnonzero(n_bytes)
    for k in range(1, 8):
        if len(filled):
            counts[filled, k] = np.add.reduceat(kind[raw] == k, offsets[filled], dtype=np.int64)
    visible = np.maximum(counts[:, [1, 2, 3, 4, 5, 7]].sum(axis=1), 1)
    per_word = np.maximum(n_words, 1)
    share = lambda x, of: np.log((x + 0.5) / (of + 1.0))
    return np.column_stack([
        np.log1p(n_words),
        np.log(visible / per_word),
        share(counts[:, 2], visible),
        share(counts[:, 3], visible),
        share(counts[:, 4], per_word),
        share(counts[:, 5], per_word),
        share(counts[:, 6], per_word),
        np.sqrt(counts[:, 7] / visible),
        np.sqrt(_repeats(words, at) / per_word),
        np.sqrt(_repeats(runs, runs_at) / per_word),
    ])


@dataclass
class Density:
    """A normal density, kept as its mean, inverted Cholesky factor and log scale."""

    mean: np.ndarray
    inverse_factor: np.ndarray
    log_scale: float

    def log(self, x: np.ndarray) -> np.ndarray:
        return self.log_scale - 0.5 * np.square((x - self.mean) @ self.inverse_factor.T).sum(axis=1)


@dataclass
class QualityModel:
    """``good`` and ``poor`` densities over standardised statistics, and the scale of their difference."""

    center: np.ndarray
    spread: np.ndarray
    good: Density
    poor: Density
    slope: float
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        x = np.clip((x - self.center) / self.spread, -8, 8)
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * (self.good.log(x) - self.poor.log(x)), -30, 30)))


def _density(x: np.ndarray, pooled: np.ndarray, to_diagonal: float, to_pooled: float, share: float) -> Density:
    own = np.cov(x, rowvar=False) if len(x) > 1 else pooled
    weight = to_pooled + (1 - to_pooled) / (1 + len(x) / (2 * x.shape[1]))  # few rows lean on all rows' covariance
    mixed = (1 - weight) * own + weight * pooled
    shrunk = (1 - to_diagonal) * mixed + to_diagonal * np.diag(np.diag(mixed)) + 0.01 * np.eye(len(mixed))
    factor = np.linalg.cholesky(shrunk)
    return Density(x.mean(axis=0), np.linalg.inv(factor), float(np.log(share) - np.log(factor.diagonal()).sum()))


def _soften(gap: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """The slope and base that turn log-density gaps into chances: densities are sharper than labels.

    Both labels weigh alike, so the rarer one is not given up for the
    other.
    """
    unit = np.median(np.abs(gap)) + 1e-9
    g, weight = np.clip(gap / unit, -5, 5), np.where(good, 0.5 / good.mean(), 0.5 / (~good).mean())
    best = (np.inf, 1.0, 0.0)
    for slope in np.geomspace(0.5, 20, 25):
        for base in np.linspace(-2, 2, 17) * slope:
            loss = (weight * np.log1p(np.exp(np.where(good, -1, 1) * (slope * g + base)))).mean() + 0.001 * slope
            best = min(best, (loss, slope, base))
    return best[1] / unit, best[2]


def fit(x: np.ndarray, good: np.ndarray, to_diagonal: float = 0.1, to_pooled: float = 0.02) -> QualityModel:
    """A model of rows ``x`` with labels ``good``: without rows, one that scores every text 0.5.

    Rows of one label alone raise a ``ValueError``.
    """
    if not len(x):
        flat = Density(np.zeros(x.shape[1]), np.eye(x.shape[1]), 0.0)
        return QualityModel(np.zeros(x.shape[1]), np.ones(x.shape[1]), flat, flat, 0.0, 0.0)
    if good.all() or not good.any():
        raise ValueError("quality labels of both kinds are needed to fit a model")
    center, spread = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = np.clip((x - center) / spread, -8, 8)
    pooled = np.cov(z, rowvar=False)
    densities = [_density(z[y], pooled, to_diagonal, to_pooled, y.mean()) for y in (good, ~good)]
    slope, base = _soften(densities[0].log(z) - densities[1].log(z), good)
    return QualityModel(center, spread, *densities, slope, base)


def fit_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, rows: int = 20_000, label: str = "quality") -> QualityModel:
    """A model fitted on up to ``rows`` labelled documents (1 good, 0 poor).

    Without any, all texts score 0.5; labels of one kind alone raise a
    ``ValueError``. Null texts count as empty, and equal rows as often as
    they occur.
    """
    width = statistics(pa.array(["x"]), WordHasher(True, 16)).shape[1]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(fold_case=True)
        for batch in batches:
            x = statistics(batch.column(0), hasher)
            yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), batch.column(1).cast(pa.int32())], ["x", "label"])

    sample = labelled_sample(docs, labels, label, rows, learn_from).mapInArrow(describe, "x array<double>, label int").toPandas()
    return fit(np.array(sample["x"].tolist(), float).reshape(-1, width), sample["label"].to_numpy() == 1)


def quality_score(text: Column, model: QualityModel) -> Column:
    """From 0 to 1: how likely the text is of good quality. Null and empty texts are scored as texts without words."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher(fold_case=True)
        for column in columns:
            parts = [column.slice(i, SENT_ROWS) for i in range(0, len(column), SENT_ROWS)]
            found = [model.score(statistics(x, hasher)) for x in parts]
            yield pa.array(np.concatenate(found) if found else [], pa.float64())

    return score(text)


ship_by_value(__name__)
