"""Jobs on stored comments: Avro records, label text, and a store that can forget a user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import strict_long
from chorus.operators import records
from chorus.plans import inputs
from chorus.session import work_dir
from chorus.sources import avro_store, label_text
from chorus.sources.comment_store import CommentStore


def avro_record_store(spark: SparkSession, data_dir: str) -> DataFrame:
    path = work_dir(spark, "comments_avro")
    avro_store.write_comments(records.comment_projection(inputs.comment_log(spark, data_dir)), path)
    return avro_store.read_comments(spark, path)


def delimited_label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write labels as text, read them back typed; bad keys go to quarantine."""
    path = work_dir(spark, "labels_text")
    label_text.write_labels(inputs.table(spark, data_dir, "sentiment_out"), path)
    back = label_text.read_labels(spark, path).withColumn("id", strict_long(F.col("msg_key")))
    back.where(F.col("id").isNull()).write.parquet(work_dir(spark, "quarantine/label_text"))
    return back.where(F.col("id").isNotNull()).select(
        "log_partition", "log_offset", "id", "sentiment"
    )


def forget_user(spark: SparkSession, data_dir: str, user: str = "u/flombert") -> DataFrame:
    """Store comments, keywords, labels and counts, erase a user from all of them, and return the counts left."""
    store = CommentStore(spark, inputs.table(spark, data_dir, "stop_words"))
    store.land(inputs.comment_log(spark, data_dir), inputs.table(spark, data_dir, "sentiment_out"))
    store.forget(user)
    return store.counts()
