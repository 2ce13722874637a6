"""Words that mark positive and negative comments, learned from outside labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast


def words_of(body: Column) -> Column:
    """The distinct words of a text: runs of letters, marks and inner apostrophes, lower case."""
    plain = F.translate(F.lower(body), "’", "'")
    runs = F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{M}']+"), F.lit(0))
    return F.array_remove(F.array_distinct(F.transform(runs, lambda w: F.btrim(w, F.lit("'")))), "")


def opinion_words(comments: DataFrame, labels: DataFrame, lexicon: DataFrame, least: float = 4.0) -> DataFrame:
    """(word, polarity, strength, positive, negative, known) for words that lean clearly to one label.

    ``strength`` is the log odds ratio of the word between positive and
    negative comments over its standard error (each count plus a half); words
    from ``least`` on are returned. ``known`` tells whether ``lexicon`` has
    the word already.
    """
    judged = comments.select("id", "body").join(labels.where(F.col("sentiment").isin("positive", "negative")).select("id", "sentiment"), "id")
    judged = judged.withColumn("good", (F.col("sentiment") == "positive").cast("long"))
    total = judged.agg(F.coalesce(F.sum("good"), F.lit(0)).alias("p"), F.coalesce(F.sum(1 - F.col("good")), F.lit(0)).alias("n")).first()
    counts = judged.select("good", F.explode(words_of(F.col("body"))).alias("word")).groupBy("word").agg(
        F.sum("good").alias("positive"), F.sum(1 - F.col("good")).alias("negative")
    )
    a, b = F.col("positive") + 0.5, F.col("negative") + 0.5
    c, d = F.lit(total.p) - F.col("positive") + 0.5, F.lit(total.n) - F.col("negative") + 0.5
    strength = F.log(a * d / (b * c)) / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
    strong = counts.withColumn("strength", strength).where(F.abs("strength") >= least)
    old = bounded_broadcast(lexicon.select(F.lower("word").alias("word"), F.lit(True).alias("known")).distinct())
    return strong.join(old, "word", "left").select(
        "word", F.signum("strength").cast("int").alias("polarity"), "strength", "positive", "negative", F.coalesce("known", F.lit(False)).alias("known")
    )
