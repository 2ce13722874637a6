"""Count changelogs: one running count per input record, limits and snapshots.

A changelog row (seq, key, qty) says that after the record at ``seq`` the
key ``key`` had been seen ``qty`` times. The running count per key is a
two-pass prefix sum over ordering buckets, not a window over each key,
so a key holding a large share of the records does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast

SEQ_BUCKET = 1 << 20


def count_changelog(records: DataFrame, key: str, seq: str = "seq", bucket: int = SEQ_BUCKET):
    """(seq, key, qty) from records with a gap-free ``seq`` and a ``key`` column.

    Pass 1 counts records per (bucket, key) and accumulates those counts
    over buckets (a table of at most buckets x keys rows). Pass 2 adds the
    running count within each bucket and key.
    """
    keyed = records.select(F.col(seq).alias("seq"), F.col(key).alias("key")).withColumn(
        "_b", F.floor(F.col("seq") / F.lit(bucket))
    )
    per_bucket = keyed.groupBy("_b", "key").agg(F.count(F.lit(1)).alias("_n"))
    starts = per_bucket.select(
        "_b",
        "key",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("key")
                .orderBy("_b")
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_start"),
    ).checkpoint(eager=True)
    starts = bounded_broadcast(starts)
    w = Window.partitionBy("_b", "key").orderBy("seq")
    return keyed.join(starts, ["_b", "key"]).select(
        "seq", "key", (F.col("_start") + F.row_number().over(w)).alias("qty")
    )


def changelog_limit(changelog: DataFrame, n: int) -> DataFrame:
    """The first ``n`` updates (``seq`` < n)."""
    return changelog.where(F.col("seq") < n)


def latest_value_per_key(changelog: DataFrame) -> DataFrame:
    """(key, qty) from each key's update with the largest ``seq``."""
    return changelog.groupBy("key").agg(F.max_by("qty", "seq").alias("qty"))
