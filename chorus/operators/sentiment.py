"""Lexicon sentiment classification with negation.

After Hu and Liu, "Mining and Summarizing Customer Reviews" (2004): count
opinion-word hits of each polarity. A hit is flipped when one of the two
preceding words of its clause negates it. Hits of both signs give
``mixed``, of one sign ``positive`` or ``negative``, none ``neutral``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast

CLASSES = ["positive", "negative", "mixed", "neutral"]

# Clause breaks: . ! ? , ; : and line feed.
CLAUSE_BREAKS = "[.!?,;:\\n]"
# Words that negate an opinion word up to two words later.
NEGATORS = ["not", "no", "never"]


def _is_negator(w: Column) -> Column:
    return w.isin(*NEGATORS) | w.endswith("n't")


def clause_words(body: Column) -> Column:
    """Array of clauses, each an array of words (a-z and inner apostrophes)."""
    text = F.regexp_replace(F.lower(F.coalesce(body, F.lit(""))), "’", "'")
    clauses = F.split(text, CLAUSE_BREAKS, -1)

    def words(clause):
        raw = F.regexp_extract_all(clause, F.lit("[a-z']+"), 0)
        stripped = F.transform(raw, lambda w: F.regexp_replace(w, r"\A'+|'+\z", ""))
        return F.filter(stripped, lambda w: w != "")

    return F.transform(clauses, words)


def negated_words(words: Column) -> Column:
    """Array of (word, negated) for one clause's words."""
    return F.transform(
        words,
        lambda w, i: F.struct(
            w.alias("word"),
            (
                ((i >= 1) & F.coalesce(_is_negator(F.get(words, i - 1)), F.lit(False)))
                | ((i >= 2) & F.coalesce(_is_negator(F.get(words, i - 2)), F.lit(False)))
            ).alias("negated"),
        ),
    )


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """(word, polarity) with words lower-cased and listed once."""
    return lexicon.select(F.lower("word").alias("word"), "polarity").dropDuplicates(["word"])


def word_hits(comments: DataFrame, lexicon: DataFrame, text_col: str = "body") -> DataFrame:
    """(id, polarity) per opinion-word hit, negation applied."""
    words = comments.select(
        "id",
        F.explode(F.flatten(F.transform(clause_words(F.col(text_col)), negated_words))).alias("w"),
    ).select("id", F.col("w.word").alias("word"), F.col("w.negated").alias("negated"))
    lex = bounded_broadcast(lexicon_table(lexicon))
    return words.join(lex, "word").select(
        "id",
        F.when(F.col("negated"), -F.col("polarity")).otherwise(F.col("polarity")).alias(
            "polarity"
        ),
    )


def sentiment_classify(comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(id, sentiment) for every comment."""
    hits = word_hits(comments, lexicon).groupBy("id").agg(
        F.max(F.col("polarity") > 0).alias("_pos"), F.max(F.col("polarity") < 0).alias("_neg")
    )
    label = (
        F.when(F.col("_pos") & F.col("_neg"), "mixed")
        .when(F.col("_pos"), "positive")
        .when(F.col("_neg"), "negative")
        .otherwise("neutral")
    )
    return comments.select("id").join(hits.hint("merge"), "id", "left").select(
        "id", label.alias("sentiment")
    )
