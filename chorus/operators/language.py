"""Language detection with character-trigram rank profiles.

After Cavnar and Trenkle, "N-Gram-Based Text Categorization" (1994): a
language's profile is its most frequent character trigrams, weighted by
rank. A text is scored against every profile by summing the weights of
its trigram occurrences; the highest total wins, ties to the smaller
code. The whole text is examined. Fitting and detection are aggregates
and a broadcast join against the profile table, whose size is bounded by
(number of languages) x (profile size).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.sizing import LOOKUP_ROW_LIMIT, bounded_broadcast
from chorus.functions.text import strip_ws

PROFILE_SIZE = 300
UNDEFINED = "undefined"


def letters_only(text: Column) -> Column:
    """Lower-case text with each run of non-letters turned into one space, padded."""
    t = F.regexp_replace(F.lower(text), r"[^\p{L}]+", " ")
    t = F.regexp_replace(t, r"\A +| +\z", "")
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.concat(F.lit(" "), t, F.lit(" ")))


def trigrams(text: Column) -> Column:
    """All overlapping three-character windows of the normalised text.

    A look-ahead match yields every window in one linear regex scan; the
    result is null when the text has no letter.
    """
    return F.regexp_extract_all(letters_only(text), F.lit("(?=(.{3}))"), 1)


def clean_samples(samples: DataFrame) -> DataFrame:
    """(sample_id, code, text): one row per sample id, code trimmed and lower case."""
    return samples.dropDuplicates(["sample_id"]).select(
        "sample_id", F.lower(strip_ws(F.col("lang"))).alias("code"), "text"
    )


def language_profile_fit(
    samples: DataFrame, profile_size: int = PROFILE_SIZE
) -> DataFrame:
    """(code, gram, weight) from cleaned labelled samples with text.

    Trigram counts are aggregated on (code, gram); the top-``profile_size``
    cut per code is a group-limited window, applied partially before its
    shuffle, so a dominant language only sends its best grams.
    """
    grams = samples.where(F.col("text").isNotNull() & F.col("code").isNotNull()).select(
        "code", F.explode(trigrams(F.col("text"))).alias("gram")
    )
    counts = grams.groupBy("code", "gram").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("code").orderBy(F.col("n").desc(), "gram")
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= profile_size)
        .select("code", "gram", (F.lit(profile_size + 1) - F.col("rank")).alias("weight"))
    )


def language_detect(
    comments: DataFrame, profiles: DataFrame, text_col: str = "body", key: str = "id"
) -> DataFrame:
    """(key, code): best-scoring profile per text; null when nothing matches.

    Rows are keyed by ``key``; when the input is hash-partitioned by it,
    the per-text sums and the pick of the best code add no shuffle. A trigram
    meets one row with its weights in all languages, and a text has one row
    of sums, so the work hardly grows with the number of languages.
    """
    codes, n = profiles.agg(F.sort_array(F.collect_set("code")), F.count(F.lit(1))).first()
    if not codes:
        return comments.select(key, F.lit(None).cast("string").alias("code"))
    sums = [f"_{i}" for i in range(len(codes))]
    weights = [F.sum(F.when(F.col("code") == code, F.col("weight"))).alias(s) for code, s in zip(codes, sums)]
    prof = profiles.groupBy("gram").agg(*weights)
    prof = F.broadcast(prof) if n <= LOOKUP_ROW_LIMIT else prof
    grams = comments.select(key, F.explode(trigrams(F.col(text_col))).alias("gram"))
    scores = grams.join(prof, "gram").groupBy(key).agg(*[F.sum(s).alias(s) for s in sums])
    ranked = [F.struct(F.col(s).alias("score"), F.lit(-i).alias("place"), F.lit(code).alias("code")) for i, (code, s) in enumerate(zip(codes, sums))]
    best = scores.select(key, F.sort_array(F.array(*ranked), asc=False)[0]["code"].alias("code"))
    return comments.select(key).join(best.hint("merge"), key, "left")


def language_name_lookup(codes: DataFrame, names: DataFrame, code_col: str = "code") -> DataFrame:
    """Adds ``lang``: the English name of the code, ``undefined`` for a miss."""
    table = bounded_broadcast(
        names.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    )
    return (
        codes.join(table, codes[code_col] == table["_code"], "left")
        .withColumn("lang", F.coalesce(F.col("_name"), F.lit(UNDEFINED)))
        .drop("_code", "_name")
    )


def language_enrich(
    comments: DataFrame, profiles: DataFrame, names: DataFrame
) -> DataFrame:
    """Every comment with all its fields and ``lang`` appended."""
    codes = language_detect(comments, profiles)
    named = language_name_lookup(codes, names).select("id", "lang")
    return comments.join(named.hint("merge"), "id", "left").withColumn(
        "lang", F.coalesce("lang", F.lit(UNDEFINED))
    )


def held_out(samples: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Split cleaned samples: train on sample_id % folds <> 0, test on the rest."""
    fold = F.pmod(F.col("sample_id"), F.lit(folds))
    return samples.where(fold != 0), samples.where((fold == 0) & F.col("text").isNotNull())


def language_detect_accuracy(samples: DataFrame, folds: int = 5) -> DataFrame:
    """(code, samples, correct, accuracy) on held-out samples."""
    cleaned = clean_samples(samples)
    train, test = held_out(cleaned, folds)
    profiles = language_profile_fit(train)
    predicted = language_detect(
        test.select("sample_id", "text"), profiles, text_col="text", key="sample_id"
    ).withColumnRenamed("code", "_pred")
    scored = test.join(predicted, "sample_id", "left")
    return (
        scored.groupBy("code")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count(F.when(F.col("_pred") == F.col("code"), 1)).alias("correct"),
        )
        .withColumn("accuracy", F.col("correct") / F.col("samples"))
    )
