"""Grade how toxic texts are by cumulative-link ordinal regression.

A text's features are the beginnings of its words: the first four and the
first eight bytes of every run of letters, lower case. Word beginnings
survive inflection, so forms never seen in fitting are recognised. One
weight per feature and one threshold per grade give the chance that a
text is beyond each grade; their sum is the expected severity.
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
from chorus.llm.words import text_bytes

SENT_ROWS = 2_000


def word_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all words' beginnings, and the text each is from: two keys for a word of over four bytes."""
    if len(texts) > SENT_ROWS:
        parts = [(word_starts(texts.slice(i, SENT_ROWS)), i) for i in range(0, len(texts), SENT_ROWS)]
        return np.concatenate([k for (k, _), _ in parts]), np.concatenate([t + i for (_, t), i in parts])
    raw, offsets = text_bytes(texts)
    letter = np.zeros(256, np.uint64)
    letter[65:91] = letter[97:123] = np.arange(97, 123)
    letter[128:] = np.arange(128, 256)
    values = np.concatenate([letter[raw], np.zeros(8, np.uint64)])
    is_letter = values[: len(raw)] > 0
    start = is_letter.copy()
    start[1:] &= ~is_letter[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    start[firsts] = is_letter[firsts]
    at = np.flatnonzero(start)
    text = np.searchsorted(offsets, at, "right") - 1
    key, inside, short = np.zeros(len(at), np.uint64), at < offsets[text + 1], None
    for i in range(8):
        inside = inside & (at + i < offsets[text + 1]) & (values[at + i] > 0)
        key |= np.where(inside, values[at + i], np.uint64(0)) << np.uint64(8 * i)
        if i == 3:
            short = key.copy()
    long = key != short
    return np.concatenate([key, short[long]]), np.concatenate([text, text[long]])


@dataclass
class SeverityModel:
    """``keys`` (sorted) with their ``weights``, and the ``thresholds`` between grades."""

    keys: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, value) of all known features, each counted in the whole text."""
        keys, text = word_starts(texts)
        i = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
        known = self.keys[i] == keys if len(self.keys) else np.zeros(len(keys), bool)
        pairs, counts = np.unique(text[known] * len(self.keys) + i[known], return_counts=True)
        return pairs // max(len(self.keys), 1), pairs % max(len(self.keys), 1), np.log1p(counts)

    def beyond(self, texts: pa.Array) -> np.ndarray:
        """For each text and grade above 0, the chance that the text has at least this grade."""
        text, feature, value = self.features(texts)
        sums = np.bincount(text, self.weights[feature] * value, minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums[:, None] - self.thresholds, -30, 30)))


def telling_keys(keys: np.ndarray, text: np.ndarray, toxic: np.ndarray, most: int) -> np.ndarray:
    """Features whose share of toxic texts is higher than chance explains, given how many features there are."""
    names = np.unique(keys[toxic[text]])
    if not len(names):  # no toxic text holds a letter
        return names
    where = np.minimum(np.searchsorted(names, keys), len(names) - 1)
    seen = names[where] == keys
    once = np.unique(where[seen] * len(toxic) + text[seen])
    where, marked = once // len(toxic), toxic[once % len(toxic)]
    n1, n0 = np.bincount(where[marked], minlength=len(names)), np.bincount(where[~marked], minlength=len(names))
    n, share = n1 + n0, toxic.mean()
    gain = n1 * np.log(n1 / n / share) + n0 * np.log(np.maximum(n0, 1e-9) / n / (1 - share))
    good = (n1 > 2 * n0) & (gain > 0.6 * np.log(len(names) + 1))
    order = np.argsort(-gain[good], kind="stable")[:most]
    return np.sort(names[good][order])


def fit(texts: pa.Array, toxic: np.ndarray, most_features: int = 5_000, steps: int = 1_500) -> SeverityModel:
    """A model of texts marked toxic or not.

    Marks say nothing about severity, so grades are made from them: 0 for
    a clean text; 1, 2 or 3 for a toxic one by how many telling words it
    holds (to two, to four, more). Without texts, or without any telling
    word, no text is found toxic. Texts of one kind alone raise a
    ``ValueError``.
    """
    nothing_tells = SeverityModel(np.array([], np.uint64), np.array([]), np.array([2.0, 4.0, 6.0]))
    if not len(toxic):
        return nothing_tells
    if toxic.all() or not toxic.any():
        raise ValueError("texts of both kinds are needed to fit a model")
    keys = telling_keys(*word_starts(texts), toxic, most_features)
    if not len(keys):
        return nothing_tells
    model = SeverityModel(keys, np.zeros(len(keys)), np.array([2.0, 4.0, 6.0]))
    text, feature, value = model.features(texts)
    words = np.bincount(text, np.expm1(value), minlength=len(toxic)) / 2
    grade = np.where(toxic, 1 + (words > 2) + (words > 4), 0)
    squares_w, squares_t = np.full(len(keys), 1e-6), np.full(3, 1e-6)
    for _ in range(steps):
        sums = np.bincount(text, model.weights[feature] * value, minlength=len(toxic))
        p = 1 / (1 + np.exp(-np.clip(sums[:, None] - model.thresholds, -30, 30)))
        # The likelihood of grade g is p[g] - p[g + 1]; its slope by the score is 1 - p[g] - p[g + 1].
        full = np.column_stack([np.ones(len(p)), p, np.zeros(len(p))])
        rows = np.arange(len(p))
        upper, lower = full[rows, grade], full[rows, grade + 1]
        slope = 1 - upper - lower
        by_weight = np.bincount(feature, slope[text] * value, minlength=len(keys)) - 0.002 * model.weights
        width = np.maximum(upper - lower, 1e-9)
        by_threshold = np.array([
            (np.where(grade == k, lower * (1 - lower) / width, 0) - np.where(grade == k + 1, upper * (1 - upper) / width, 0)).sum()
            for k in range(3)
        ])
        squares_w += by_weight**2
        squares_t += by_threshold**2
        model.weights += 0.5 * by_weight / np.sqrt(squares_w)
        model.thresholds = np.maximum.accumulate(model.thresholds + 0.3 * by_threshold / np.sqrt(squares_t) + [0, 1e-3, 2e-3])
    return model


def fit_severity(docs: DataFrame, labels: DataFrame, rows: int = 8_000, label: str = "toxic") -> SeverityModel:
    """A model fitted on up to ``rows`` labelled documents (1 toxic, 0 clean), as ``fit`` describes."""
    sample = labelled_sample(docs, labels, label, rows).toArrow()
    toxic = sample.column("label").to_numpy() == 1
    return fit(sample.column("text").combine_chunks(), toxic)


def with_severity(docs: DataFrame, model: SeverityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``severity`` (expected grade, 0 to 3), ``toxicity`` (chance of any grade above 0) and ``toxic`` (1 from a chance of half).

    Null and empty texts hold no toxic words. Columns that already have
    these names are replaced.
    """

    @F.arrow_udf("struct<severity:double,toxicity:double>")
    def grade(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [model.beyond(column.slice(i, SENT_ROWS)) for i in range(0, len(column), SENT_ROWS)]
            p = np.concatenate(parts) if parts else np.zeros((0, 3))
            yield pa.StructArray.from_arrays([pa.array(p.sum(axis=1)), pa.array(p[:, 0])], ["severity", "toxicity"])

    graded = docs.withColumn("graded", grade(F.col(text)))
    parts = {"severity": F.col("graded.severity"), "toxicity": F.col("graded.toxicity")}
    return graded.withColumns(parts).drop("graded").withColumn("toxic", (F.col("toxicity") >= 0.5).cast("int"))


ship_by_value(__name__)
