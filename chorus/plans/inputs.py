"""Shared first steps of the jobs: read and clean the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chorus.operators import records
from chorus.sources.tables import read_table


def comment_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "comment_log")


def valid_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid comment id (see ``records.comment_dedupe``)."""
    return records.comment_dedupe(comment_log(spark, data_dir))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)
