"""Stateful operators over the comment and label streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.functions.shipping import ship_by_value
from chorus.functions.text import strict_long
from chorus.schemas import COMMENT_FIELDS
from chorus.streaming.by_id import follow_ids
from chorus.streaming.io import CATCH_UP, BatchTable

POSITION = ["log_partition", "log_offset"]
PAIR = "comment array<long>, texts array<string>, labelled array<long>, label array<string>"


def _stored(query: DataFrame, changes: BatchTable, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = query.writeStream.outputMode("update").foreachBatch(changes.write)
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start()


def _earlier_copy(records: list, before: tuple | None) -> tuple[tuple | None, list[tuple]]:
    """The copy of one comment that is earlier than all copies seen before, if any. Only its position is kept."""
    place, found = before, None
    for partition, offset, texts in records:
        if place is None or (partition, offset) < place:
            place, found = (int(partition), int(offset)), list(texts)
    return place, [] if found is None else [(*place, found)]


def start_stream_dedupe(
    stream: DataFrame, changes: BatchTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep, per valid id, the copy with the smallest position (update mode).

    Every trigger appends the ids whose kept copy changed; the current
    table is the smallest-position copy per id over those changes. State
    holds positions, no text.
    """
    texts = F.array(*COMMENT_FIELDS, F.unix_micros("produced_at").cast("string"))
    copies = stream.where(F.col("corrupt_record").isNull()).select("id", *POSITION, texts.alias("texts"))
    earlier = follow_ids(copies, _earlier_copy, "log_partition int, log_offset long, texts array<string>")
    return _stored(earlier, changes, checkpoint, trigger)


def dedupe_result(spark: SparkSession, changes: BatchTable) -> DataFrame:
    rows = changes.read(spark).groupBy("id").agg(F.min(F.struct(*POSITION, "texts")).alias("c"))
    texts = [F.col("c.texts")[i].alias(name) for i, name in enumerate(COMMENT_FIELDS)]
    produced = F.timestamp_micros(F.col("c.texts")[len(COMMENT_FIELDS)].cast("long")).alias("produced_at")
    return rows.select("id", *texts, *[F.col(f"c.{c}").alias(c) for c in POSITION], produced)


def label_events(labels: DataFrame) -> DataFrame:
    return labels.withColumn("id", strict_long(F.col("msg_key"))).where(F.col("id").isNotNull())


def _pair(records: list, before: tuple | None) -> tuple[tuple | None, list[tuple]]:
    """What changes in the pair of one comment and its label.

    A comment's texts are kept only until they are stored with a first label.
    """
    comment, texts, labelled, label = before or (None, None, None, None)
    changed = False
    for is_label, partition, offset, values in records:
        place = [int(partition), int(offset)]
        if is_label and (labelled is None or place > list(labelled)):
            labelled, label, changed = place, list(values), True
        elif not is_label and (comment is None or place < list(comment)):
            comment, texts, changed = place, list(values), True
    if not changed:
        return before, []
    if comment is None or labelled is None:
        return (comment, texts, labelled, label), []
    return (comment, None, labelled, label), [(comment, texts, labelled, label)]


def start_comment_label_join(
    comments: DataFrame,
    labels: DataFrame,
    changes: BatchTable,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Join comments and labels by id as both arrive, in any order.

    Each id goes with the earliest copy of its comment and its latest label.
    Each trigger appends the ids whose pair changed and has both sides, so
    repeated comments or labels never multiply rows. State holds the texts
    of comments that still wait for a label, and no others.
    """
    said = comments.where(F.col("corrupt_record").isNull()).select("id", F.lit(False).alias("is_label"), *POSITION, F.array("subreddit", "body").alias("texts"))
    label = F.array("sentiment", F.unix_micros("produced_at").cast("string"))
    judged = label_events(labels).select("id", F.lit(True).alias("is_label"), *POSITION, label.alias("texts"))
    pairs = follow_ids(said.unionByName(judged), _pair, PAIR)
    return _stored(pairs, changes, checkpoint, trigger)


def comment_label_join_result(spark: SparkSession, changes: BatchTable) -> DataFrame:
    # A change of the label alone has no texts.
    told = F.when(F.col("texts").isNotNull(), F.struct("comment", "texts"))
    current = changes.read(spark).groupBy("id").agg(F.min(told).alias("c"), F.max(F.struct("labelled", "label")).alias("l"))
    return current.select(
        "id",
        F.col("c.texts")[0].alias("subreddit"),
        F.col("c.texts")[1].alias("body"),
        F.col("l.label")[0].alias("sentiment"),
        F.timestamp_micros(F.col("l.label")[1].cast("long")).alias("labelled_at"),
    )


def start_count_changelog(
    stream: DataFrame,
    key: str,
    changelog: BatchTable,
    totals_root: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Emit (seq, key, qty) for every streamed record: the count changelog.

    Records are taken in (log_partition, log_offset) order within each
    micro-batch and micro-batches in arrival order. Per trigger, the
    batch is numbered after the records of earlier triggers, the running
    count per key is the bucketed prefix sum of ``changelog.count_changelog``
    (never one task per key), and each key's total from earlier triggers is
    added from a small versioned totals table (one row per key). A trigger
    re-run after a failure reads and writes the same versions.
    """
    from chorus.functions.sizing import bounded_broadcast
    from chorus.operators import changelog as C
    from chorus.operators import records

    def totals(spark: SparkSession, version: int) -> DataFrame:
        if version < 0:
            return spark.createDataFrame([], "key string, total bigint")
        return spark.read.parquet(f"{totals_root}/v={version}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = totals(spark, batch_id - 1).persist()
        offset = before.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]
        numbered = records.global_sequence(
            batch.select(*POSITION, F.col(key).alias("_k")), POSITION, records.position_bucket()
        ).withColumn("seq", F.col("seq") + F.lit(offset))
        log = C.count_changelog(numbered, "_k")
        prev = bounded_broadcast(before.select(F.col("key"), F.col("total").alias("_prev")))
        out = log.join(prev, "key", "left").select(
            "seq", "key", (F.col("qty") + F.coalesce("_prev", F.lit(0))).alias("qty")
        )
        changelog.write(out, batch_id)
        added = numbered.groupBy(F.col("_k").alias("key")).agg(F.count(F.lit(1)).alias("total"))
        (
            before.unionByName(added)
            .groupBy("key")
            .agg(F.sum("total").alias("total"))
            .write.mode("overwrite")
            .parquet(f"{totals_root}/v={batch_id}")
        )
        before.unpersist()

    return (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or CATCH_UP))
        .start()
    )


ship_by_value(__name__)
