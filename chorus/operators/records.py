"""Operators over the landed comment stream: validation, projection, dedupe, order.

The landed stream repeats records in two ways. A landing replay stores
the same record again under the same (log_partition, log_offset); a
producer retry sends the same comment id under a new offset. Undecodable
records carry their raw text in ``corrupt_record``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast
from chorus.schemas import COMMENT_FIELDS

POSITION = ["log_partition", "log_offset"]

# Offsets per ordering bucket for the global sequence numbering.
SEQUENCE_BUCKET = 1 << 20


def distinct_positions(log: DataFrame) -> DataFrame:
    """One row per (log_partition, log_offset): landing replays collapse.

    Rows with the same position are copies, so any one of them will do;
    the aggregate combines map-side before the shuffle.
    """
    return log.dropDuplicates(POSITION)


def valid_record_filter(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into a validity check per position and the rejected rows.

    Returns ``(checks, rejected)``: checks has (log_partition,
    log_offset, id, valid, reason); rejected keeps the raw text of each
    undecodable record for the quarantine table.
    """
    rows = distinct_positions(
        log.select(*POSITION, "id", "corrupt_record", "produced_at")
    )
    bad = F.col("corrupt_record").isNotNull()
    checks = rows.select(
        *POSITION,
        "id",
        (~bad).alias("valid"),
        F.when(bad, F.lit("undecodable")).alias("reason"),
    )
    rejected = rows.where(bad).select(
        *POSITION, "id", "corrupt_record", "produced_at", F.lit("undecodable").alias("reason")
    )
    return checks, rejected


def undecodable(log: DataFrame) -> DataFrame:
    """The quarantine rows alone: undecodable records, one per position.

    Filtering first keeps the position dedupe to the few rejected rows.
    """
    bad = log.where(F.col("corrupt_record").isNotNull())
    return distinct_positions(
        bad.select(*POSITION, "id", "corrupt_record", "produced_at")
    ).withColumn("reason", F.lit("undecodable"))


def comment_projection(log: DataFrame) -> DataFrame:
    """Typed comments, one per distinct position of a decodable record."""
    valid = log.where(F.col("corrupt_record").isNull())
    return distinct_positions(valid.select(*POSITION, "id", *COMMENT_FIELDS))


def comment_dedupe(log: DataFrame) -> DataFrame:
    """One row per valid comment id, position taken from its earliest copy.

    A row_number()==1 window over ``id``: Spark plans it with a partial
    group limit before the shuffle, so every map task forwards at most one
    copy per id and a hot id cannot pile up in one task. The output is
    hash-partitioned by ``id``; the per-comment text jobs downstream keep
    that partitioning and add no further shuffle.
    """
    valid = log.where(F.col("corrupt_record").isNull()).select(
        "id", *COMMENT_FIELDS, *POSITION, "produced_at"
    )
    w = Window.partitionBy("id").orderBy(*POSITION)
    return (
        valid.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") == 1)
        .drop("_rn")
    )


def global_sequence(
    df: DataFrame,
    order: list[str],
    bucket_of,
    seq_col: str = "seq",
    weight: str | None = None,
) -> DataFrame:
    """Number rows 0, 1, 2, ... by ``order`` without a single-task sort.

    Two passes: sum row weights per ordering bucket (a small table), turn
    the sums into bucket start offsets, join them back and add the running
    sum inside each bucket. ``bucket_of`` maps rows to a column that is
    monotone in ``order``; each bucket must fit one task. With ``weight``
    the result is the exclusive prefix sum of that column instead of the
    row number, so a row of weight w owns the numbers seq .. seq + w - 1.
    """
    w_col = F.col(weight) if weight else F.lit(1)
    keyed = df.withColumn("_bucket", bucket_of).withColumn("_w", w_col.cast("long"))
    sums = keyed.groupBy("_bucket").agg(F.sum("_w").alias("_n"))
    starts = sums.select(
        "_bucket",
        (
            F.sum("_n").over(
                Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
            )
        ).alias("_start"),
    ).fillna(0, subset=["_start"])
    # The start table has one row per bucket. It is computed once and
    # stored in the checkpoint folder, so the size check is a cheap read
    # and the join does not re-plan the aggregate.
    starts = bounded_broadcast(starts.checkpoint(eager=True))
    w = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        keyed.join(starts, "_bucket")
        .withColumn(seq_col, F.col("_start") + F.coalesce(F.sum("_w").over(w), F.lit(0)))
        .drop("_bucket", "_start", "_w")
    )


def position_bucket(bucket: int = SEQUENCE_BUCKET):
    """Ordering bucket over (log_partition, log_offset)."""
    return F.struct(
        F.col("log_partition").alias("p"),
        F.floor(F.col("log_offset") / F.lit(bucket)).alias("b"),
    )


def sequence_rekey(projection: DataFrame, bucket: int = SEQUENCE_BUCKET) -> DataFrame:
    """Arrival-order numbering (0-based) of the distinct valid records."""
    return global_sequence(
        projection.select(*POSITION, "id"), POSITION, position_bucket(bucket)
    ).select(*POSITION, "id", "seq")


def first_in_arrival_order(df: DataFrame, n: int, seq_col: str = "seq") -> DataFrame:
    """The first ``n`` rows by (log_partition, log_offset), numbered 0..n-1.

    An ordered limit keeps each partition's best ``n`` rows before one
    merge, so the work after the scan is bounded by ``n`` times the number
    of partitions rather than by the table; the numbering runs over at
    most ``n`` rows.
    """
    first = df.orderBy(*POSITION).limit(n)
    number = F.row_number().over(Window.orderBy(*POSITION)) - 1
    return first.withColumn(seq_col, number.cast("long"))


def comments_of(log: DataFrame, arrivals: DataFrame) -> DataFrame:
    """``comment_dedupe`` for the ids of ``arrivals`` alone.

    Other comments are dropped before the dedupe, so its shuffle holds
    only copies of the wanted ones.
    """
    ids = bounded_broadcast(arrivals.select("id").distinct())
    return comment_dedupe(log.join(ids, "id", "left_semi"))
