"""Jobs joining comments with the outside labels: gaps, enrichment, upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import sentiment as S
from chorus.plans import inputs, keyword_jobs, language_jobs, sentiment_jobs
from chorus.session import work_dir


def unlabelled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid comments without any outside label, for re-sending."""
    comments = inputs.valid_comments(spark, data_dir)
    labels = sentiment_jobs.latest_labels(spark, data_dir).select("id")
    return comments.join(labels, "id", "left_anti").select(
        "id", "log_partition", "log_offset", "produced_at"
    )


def enriched_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid comment with language, lexicon class, outside label and keywords.

    All inputs are keyed and partitioned by ``id``, so the joins line up
    without re-shuffling the comments; the table is stored and re-read.
    """
    comments = inputs.valid_comments(spark, data_dir)
    lang = language_jobs.enriched(spark, data_dir, comments).select("id", "lang")
    sent = S.sentiment_classify(comments, inputs.table(spark, data_dir, "sentiment_lexicon"))
    ext = sentiment_jobs.latest_labels(spark, data_dir).select(
        "id", F.col("sentiment").alias("external_sentiment")
    )
    kw = keyword_jobs.comment_keywords(spark, data_dir, comments)
    table = (
        comments.select("id", "subreddit", "body", "controversiality", "score")
        .join(lang.hint("merge"), "id", "left")
        .join(sent.hint("merge"), "id", "left")
        .join(ext.hint("merge"), "id", "left")
        .join(kw.hint("merge"), "id", "left")
    )
    path = work_dir(spark, "enriched_comments")
    table.write.parquet(path)
    return spark.read.parquet(path)


# Expected results as DuckDB SQL (tables registered as views under their names).

UNLABELLED_COMMENTS_SQL = """
WITH valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_partition, log_offset) AS rn
    FROM comment_log WHERE corrupt_record IS NULL
  ) WHERE rn = 1
), labelled AS (
  SELECT DISTINCT TRY_CAST(k AS BIGINT) AS id FROM (
    SELECT regexp_replace(msg_key, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g') AS k
    FROM sentiment_out
  ) WHERE regexp_full_match(k, '[+-]?[0-9]+')
)
SELECT id, log_partition, log_offset, produced_at FROM valid
WHERE id NOT IN (SELECT id FROM labelled WHERE id IS NOT NULL)
"""
