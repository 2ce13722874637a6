"""A sentiment classifier trained on labelled comments: a learned lexicon.

Training finds opinion words from labelled documents. For every word,
count the training documents that hold it outside a negation, and among
them those labelled ``neutral``, ``positive`` and ``negative``. An opinion
word seldom occurs in a neutral document, so a word qualifies only when
the upper Wilson confidence bound (at ``z`` standard deviations) of its
neutral share is at most ``max_neutral``. Its polarity is that of the
label it leans to, when the lower bound of that label's share among its
positive and negative documents reaches ``min_lean``. The bounds keep
rare words, whose few labels say little, out of the lexicon.
Prediction applies the lexicon with the same clause, negation and
mixed/positive/negative/neutral rules as ``sentiment.sentiment_classify``.

All steps are aggregates over (word) with a map-side partial step; the
learned lexicon is small and is broadcast only behind a row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.sentiment import clause_words, negated_words, sentiment_classify

MAX_NEUTRAL = 0.25
MIN_LEAN = 0.6
Z = 1.5


def wilson_lower(hits, n, z: float):
    """Lower bound of the Wilson score interval for hits / n."""
    return _wilson(hits, n, z, -1)


def wilson_upper(hits, n, z: float):
    """Upper bound of the Wilson score interval for hits / n."""
    return _wilson(hits, n, z, 1)


def _wilson(hits, n, z: float, sign: int):
    p = hits / n
    z2 = z * z
    centre = p + z2 / (2 * n)
    spread = z * F.sqrt(p * (1 - p) / n + z2 / (4 * n * n))
    return (centre + sign * spread) / (1 + z2 / n)


def train(
    labelled: DataFrame,
    max_neutral: float = MAX_NEUTRAL,
    min_lean: float = MIN_LEAN,
    z: float = Z,
) -> DataFrame:
    """(word, polarity) learned from documents (id, body, label)."""
    words = labelled.select(
        "id",
        "label",
        F.explode(
            F.array_distinct(
                F.transform(
                    F.filter(
                        F.flatten(F.transform(clause_words(F.col("body")), negated_words)),
                        lambda w: ~w["negated"],
                    ),
                    lambda w: w["word"],
                )
            )
        ).alias("word"),
    )
    stats = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("label") == "neutral", 1)).alias("neu"),
        F.count(F.when(F.col("label") == "positive", 1)).alias("pos"),
        F.count(F.when(F.col("label") == "negative", 1)).alias("neg"),
    )
    n, neu, pos, neg = F.col("n"), F.col("neu"), F.col("pos"), F.col("neg")
    opinion = wilson_upper(neu, n, z) <= max_neutral
    polar = pos + neg
    polarity = (
        F.when(opinion & (polar > 0) & (wilson_lower(pos, polar, z) >= min_lean), 1)
        .when(opinion & (polar > 0) & (wilson_lower(neg, polar, z) >= min_lean), -1)
    )
    return (
        stats.select("word", polarity.alias("polarity"))
        .where(F.col("polarity").isNotNull())
    )


def predict(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(id, sentiment) for every document, by the learned lexicon."""
    return sentiment_classify(docs, lexicon)
