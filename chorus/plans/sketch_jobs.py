"""Approximate keyword reports and label-latency quantiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import community
from chorus.operators import keywords as K
from chorus.operators import sketches
from chorus.plans import inputs, keyword_jobs, sentiment_jobs


def approx_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.heavy_hitter_counts(keyword_jobs.explode_keywords(spark, data_dir), "keyword")


def approx_top_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return sketches.top_values(keyword_jobs.explode_keywords(spark, data_dir), "keyword", n)


def approx_distinct_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = inputs.valid_comments(spark, data_dir)
    exploded = K.explode_keywords(keyword_jobs.comment_keywords(spark, data_dir, comments))
    tagged = exploded.join(
        comments.select("id", community(F.col("subreddit")).alias("community")), "id"
    )
    return sketches.distinct_per_group(tagged, "community", "keyword")


def approx_label_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = inputs.valid_comments(spark, data_dir).select("id", "produced_at")
    labels = sentiment_jobs.latest_labels(spark, data_dir)
    delays = comments.join(labels, "id").select(
        (
            (F.unix_micros("labelled_at") - F.unix_micros("produced_at")) / F.lit(1e6)
        ).alias("delay")
    )
    return sketches.quantiles(delays, "delay", [0.5, 0.9, 0.99]).select(
        "p", F.col("value").alias("delay_seconds")
    )
