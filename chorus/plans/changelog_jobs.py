"""Changelog jobs over the outside label stream, in arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import changelog as C
from chorus.operators import records
from chorus.plans import inputs
from chorus.session import cut_lineage

REPORT_LIMIT = 5000


def label_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label row numbered 0, 1, ... by (log_partition, log_offset)."""
    labels = inputs.table(spark, data_dir, "sentiment_out").select(
        *records.POSITION, "sentiment"
    )
    return records.global_sequence(labels, records.POSITION, records.position_bucket())


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.count_changelog(label_sequence(spark, data_dir), "sentiment").select(
        "seq", "key", F.col("qty").cast("long")
    )


def changelog_limit(spark: SparkSession, data_dir: str, n: int = REPORT_LIMIT) -> DataFrame:
    """The first ``n`` updates, counted over the first ``n`` label rows alone.

    Every label row is one update, so later rows can't change them.
    """
    labels = inputs.table(spark, data_dir, "sentiment_out").select(*records.POSITION, "sentiment")
    first = cut_lineage(spark, records.first_in_arrival_order(labels, n), "first-labels")
    return C.count_changelog(first, "sentiment").select("seq", "key", F.col("qty").cast("long"))


def latest_value_per_key(spark: SparkSession, data_dir: str, n: int = REPORT_LIMIT) -> DataFrame:
    return C.latest_value_per_key(changelog_limit(spark, data_dir, n))


# Expected results as DuckDB SQL (tables registered as views under their names).

COUNT_CHANGELOG_SQL = """
SELECT seq, key, count(*) OVER (PARTITION BY key ORDER BY seq) AS qty FROM (
  SELECT row_number() OVER (ORDER BY log_partition, log_offset) - 1 AS seq, sentiment AS key
  FROM sentiment_out
)
"""

CHANGELOG_LIMIT_SQL = f"SELECT * FROM ({COUNT_CHANGELOG_SQL}) WHERE seq < {REPORT_LIMIT}"

LATEST_VALUE_PER_KEY_SQL = f"""
SELECT key, arg_max(qty, seq) AS qty FROM ({CHANGELOG_LIMIT_SQL}) GROUP BY key
"""
