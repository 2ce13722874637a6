"""Outside labels as delimited text: (key, label) records with their position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LABEL_TEXT = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("sentiment", T.StringType()),
    ]
)

_CSV_OPTIONS = {
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "multiLine": "true",
}


def write_labels(labels: DataFrame, path: str, mode: str = "error") -> None:
    """Write every label row as one quoted CSV record, white space kept."""
    labels.select(LABEL_TEXT.names).write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_labels(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).schema(LABEL_TEXT).csv(path)


def read_label_stream(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.options(**_CSV_OPTIONS).schema(LABEL_TEXT).csv(path)
