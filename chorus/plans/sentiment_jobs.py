"""Sentiment jobs: lexicon classes, outside labels, agreement, training, cross-tabs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.functions.text import community, integer_score, strip_ws
from chorus.operators import labels as LB
from chorus.operators import sentiment as S
from chorus.operators import sentiment_model as M
from chorus.operators.lexicon_model import lexicon_model
from chorus.operators.model_enrich import model_enrich
from chorus.plans import inputs, language_jobs
from chorus.session import work_dir


def classified(spark: SparkSession, data_dir: str, comments: DataFrame | None = None):
    comments = comments if comments is not None else inputs.valid_comments(spark, data_dir)
    return S.sentiment_classify(comments, inputs.table(spark, data_dir, "sentiment_lexicon"))


def sentiment_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified(spark, data_dir)


def count_by_sentiment(df: DataFrame) -> DataFrame:
    return df.groupBy("sentiment").agg(F.count(F.lit(1)).alias("qty"))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_by_sentiment(classified(spark, data_dir))


def latest_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return LB.sentiment_label_latest(inputs.table(spark, data_dir, "sentiment_out"))


def sentiment_label_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest outside label per comment key; bad keys go to quarantine."""
    raw = inputs.table(spark, data_dir, "sentiment_out")
    _, rejected = LB.parse_label_keys(raw)
    rejected.write.parquet(work_dir(spark, "quarantine/labels"))
    return LB.sentiment_label_latest(raw)


def sentiment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "sentiment_report")
    count_by_sentiment(latest_labels(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    ours = classified(spark, data_dir).withColumnRenamed("sentiment", "ours")
    ext = latest_labels(spark, data_dir).select("id", F.col("sentiment").alias("external"))
    return ext.join(ours, "id").groupBy("external", "ours").agg(F.count(F.lit(1)).alias("qty"))


def sentiment_model_train(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """Learn a lexicon from the outside labels (ids not divisible by ``folds``)
    and label every valid comment with it."""
    comments = inputs.valid_comments(spark, data_dir)
    labels = latest_labels(spark, data_dir).select("id", F.col("sentiment").alias("label"))
    train = comments.where(F.pmod(F.col("id"), F.lit(folds)) != 0).join(labels, "id")
    lexicon = M.train(train.select("id", "body", "label")).checkpoint(eager=True)
    return M.predict(comments.select("id", "body"), lexicon)


def sentiment_model_accuracy(spark: SparkSession, data_dir: str, folds: int = 10) -> DataFrame:
    """How often the trained model agrees with the outside labels of comments it never saw, per label."""
    unseen = latest_labels(spark, data_dir).where(F.pmod(F.col("id"), F.lit(folds)) == 0)
    predicted = sentiment_model_train(spark, data_dir, folds).withColumnRenamed("sentiment", "ours")
    judged = unseen.join(predicted, "id").groupBy("sentiment").agg(
        F.count("*").alias("comments"), F.count_if(F.col("sentiment") == F.col("ours")).alias("correct")
    )
    return judged.withColumn("accuracy", F.col("correct") / F.col("comments"))


def model_enrich_labels(spark: SparkSession, data_dir: str, model=None, fallback: str = "undefined") -> DataFrame:
    """Label every valid comment with ``model``, a factory as ``model_enrich`` takes it; by default the lexicon's."""
    model = model or lexicon_model(inputs.table(spark, data_dir, "sentiment_lexicon"))
    comments = inputs.valid_comments(spark, data_dir).select("id", "body")
    return model_enrich(comments, model, fallback=fallback).select("id", "label", "error")


def sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = inputs.valid_comments(spark, data_dir)
    langs = language_jobs.enriched(spark, data_dir, comments).select("id", "lang")
    return (
        langs.join(classified(spark, data_dir, comments), "id")
        .groupBy("lang", "sentiment")
        .agg(F.count(F.lit(1)).alias("qty"))
    )


def sentiment_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = inputs.valid_comments(spark, data_dir)
    joined = comments.select("id", community(F.col("subreddit")).alias("community")).join(
        classified(spark, data_dir, comments), "id"
    )
    counts = joined.groupBy("community", "sentiment").agg(F.count(F.lit(1)).alias("qty"))
    w = Window.partitionBy("community")
    return counts.withColumn("share", F.col("qty") / F.sum("qty").over(w))


def controversiality_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    comments = inputs.valid_comments(spark, data_dir)
    joined = comments.join(classified(spark, data_dir, comments), "id")
    score = integer_score(F.col("score"))
    return joined.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count(F.when(strip_ws(F.col("controversiality")) == "1", 1)).alias("controversial"),
        F.count(score).alias("scored"),
        F.avg(score).alias("avg_score"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )


# Expected results as DuckDB SQL (tables registered as views under their names).

SENTIMENT_LABEL_LATEST_SQL = """
WITH keyed AS (
  SELECT *, regexp_replace(msg_key, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS k
  FROM sentiment_out
), parsed AS (
  SELECT *, CASE WHEN regexp_full_match(k, '[+-]?[0-9]+') THEN TRY_CAST(k AS BIGINT) END AS id
  FROM keyed
)
SELECT id, sentiment, produced_at AS labelled_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_partition DESC, log_offset DESC) AS rn
  FROM parsed WHERE id IS NOT NULL
) WHERE rn = 1
"""

SENTIMENT_REPORT_SQL = f"""
SELECT sentiment, count(*) AS qty FROM ({SENTIMENT_LABEL_LATEST_SQL}) GROUP BY sentiment
"""
