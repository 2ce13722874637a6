"""Language jobs: fit, detect, name, enrich, count and cross-tabulate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import community, strip_ws
from chorus.operators import language as L
from chorus.operators import multilingual as M
from chorus.operators import records
from chorus.plans import inputs
from chorus.session import cut_lineage, work_dir


def fitted_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles fitted on all labelled samples, stored once (checkpoint)."""
    samples = L.clean_samples(inputs.table(spark, data_dir, "lang_samples"))
    return L.language_profile_fit(samples).checkpoint(eager=True)


def language_profile_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """(code, gram, weight): the trigram profiles fitted on all labelled samples."""
    samples = L.clean_samples(inputs.table(spark, data_dir, "lang_samples"))
    return L.language_profile_fit(samples)


def language_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = inputs.valid_comments(spark, data_dir)
    return L.language_detect(comments, fitted_profiles(spark, data_dir))


def language_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    samples = inputs.table(spark, data_dir, "lang_samples").dropDuplicates(["sample_id"])
    codes = samples.select("sample_id", F.lower(strip_ws(F.col("lang"))).alias("code"))
    return L.language_name_lookup(codes, inputs.table(spark, data_dir, "lang_names")).select(
        "sample_id", "code", "lang"
    )


def enriched(spark: SparkSession, data_dir: str, comments: DataFrame | None = None):
    comments = comments if comments is not None else inputs.valid_comments(spark, data_dir)
    return L.language_enrich(
        comments, fitted_profiles(spark, data_dir), inputs.table(spark, data_dir, "lang_names")
    )


def language_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir).select(
        "id", "subreddit", "body", "controversiality", "score", "lang"
    )


def count_by_lang(enriched_df: DataFrame) -> DataFrame:
    return enriched_df.groupBy("lang").agg(F.count(F.lit(1)).alias("qty"))


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_lang(enriched(spark, data_dir))


def language_detect_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.language_detect_accuracy(inputs.table(spark, data_dir, "lang_samples"))


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, quarantine, dedupe, detect, name, store and count."""
    log = inputs.comment_log(spark, data_dir)
    records.undecodable(log).write.parquet(work_dir(spark, "quarantine/comments"))
    enriched_path = work_dir(spark, "comments_with_lang")
    enriched(spark, data_dir, records.comment_dedupe(log)).write.parquet(enriched_path)
    report_path = work_dir(spark, "language_report")
    count_by_lang(spark.read.parquet(enriched_path)).write.parquet(report_path)
    return spark.read.parquet(report_path)


def language_report_limited(spark: SparkSession, data_dir: str, n: int = 5000) -> DataFrame:
    """Counts over the first ``n`` valid records in arrival order, retries included.

    Only the comments among those records are language-detected.
    """
    log = inputs.comment_log(spark, data_dir)
    first = records.first_in_arrival_order(
        records.comment_projection(log).select(*records.POSITION, "id"), n
    )
    first = cut_lineage(spark, first, "first-arrivals")
    langs = enriched(spark, data_dir, records.comments_of(log, first)).select("id", "lang")
    return count_by_lang(first.join(langs, "id"))


def language_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    e = enriched(spark, data_dir)
    return e.groupBy(community(F.col("subreddit")).alias("community"), "lang").agg(
        F.count(F.lit(1)).alias("qty")
    )


def multilingual_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best two keywords of every comment, by the stop words of its own language."""
    comments = inputs.valid_comments(spark, data_dir)
    samples = L.clean_samples(inputs.table(spark, data_dir, "lang_samples"))
    stops = M.language_stop_words(samples, inputs.table(spark, data_dir, "stop_words")).checkpoint(eager=True)
    codes = cut_lineage(spark, L.language_detect(comments, fitted_profiles(spark, data_dir)), "comment-languages")
    return M.multilingual_keywords(comments, codes, stops)


# Expected results as DuckDB SQL (tables registered as views under their names).

LANGUAGE_NAME_LOOKUP_SQL = """
SELECT s.sample_id, s.code, coalesce(n.name, 'undefined') AS lang
FROM (
  SELECT DISTINCT sample_id,
         lower(regexp_replace(lang, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')) AS code
  FROM lang_samples
) s LEFT JOIN lang_names n ON n.code = s.code
"""
