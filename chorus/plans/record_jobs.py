"""Jobs over the landed comment stream: projection, validation, dedupe, order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import records
from chorus.plans import inputs
from chorus.session import work_dir


def comment_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.comment_projection(inputs.comment_log(spark, data_dir))


def valid_record_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity per stored position; rejected records go to a quarantine table."""
    checks, rejected = records.valid_record_filter(inputs.comment_log(spark, data_dir))
    rejected.write.parquet(work_dir(spark, "quarantine/comments"))
    return checks


def comment_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.valid_comments(spark, data_dir)


def sequence_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.sequence_rekey(comment_projection(spark, data_dir))


# Expected results as DuckDB SQL (tables registered as views under their names).

COMMENT_PROJECTION_SQL = """
SELECT DISTINCT log_partition, log_offset, id, subreddit, body, controversiality, score
FROM comment_log WHERE corrupt_record IS NULL
"""

VALID_RECORD_FILTER_SQL = """
SELECT DISTINCT log_partition, log_offset, id,
       corrupt_record IS NULL AS valid,
       CASE WHEN corrupt_record IS NOT NULL THEN 'undecodable' END AS reason
FROM comment_log
"""

COMMENT_DEDUPE_SQL = """
SELECT id, subreddit, body, controversiality, score, log_partition, log_offset, produced_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY log_partition, log_offset) AS rn
  FROM comment_log WHERE corrupt_record IS NULL
) WHERE rn = 1
"""

SEQUENCE_REKEY_SQL = """
SELECT log_partition, log_offset, id,
       row_number() OVER (ORDER BY log_partition, log_offset) - 1 AS seq
FROM (SELECT DISTINCT log_partition, log_offset, id FROM comment_log WHERE corrupt_record IS NULL)
"""
