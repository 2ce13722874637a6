"""The outside sentiment service's label stream: parse keys, keep the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.text import strict_long

POSITION = ["log_partition", "log_offset"]


def parse_label_keys(labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split label rows into (parsed, rejected) by whether msg_key is an integer."""
    keyed = labels.withColumn("id", strict_long(F.col("msg_key")))
    rejected = keyed.where(F.col("id").isNull()).drop("id").withColumn(
        "reason", F.lit("key is not an integer")
    )
    return keyed.where(F.col("id").isNotNull()), rejected


def sentiment_label_latest(labels: DataFrame) -> DataFrame:
    """(id, sentiment, labelled_at): the label at the largest position per id.

    A row_number()==1 window: the partial group limit before the shuffle
    keeps one row per id per map task.
    """
    parsed, _ = parse_label_keys(labels)
    w = Window.partitionBy("id").orderBy(*[F.col(c).desc() for c in POSITION])
    return (
        parsed.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .select("id", "sentiment", F.col("produced_at").alias("labelled_at"))
    )
