"""Mix sources to target weights by hash thresholds, without sorting documents.

Each source gets a budget of words. Whole copies of the source fill as
much of it as they can; the rest is filled by the documents whose hash
lies below a threshold. Words are summed by source and hash bucket to
find the bucket that the threshold falls in, and only that bucket is
looked at again, in finer buckets. A larger budget has a higher
threshold, so the documents of a smaller mix are part of a larger one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.llm.words import WORD
from chorus.llm.columns import free_names
from chorus.session import cut_lineage

LEVEL_BITS = 12
LEVELS = 5
HASH_BITS = LEVEL_BITS * LEVELS


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def place(*columns: Column) -> Column:
    """A row's fixed place in the mix, from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of ``source`` and ``size``.

    Sources ordered by code point, null last, take ``weights`` in turn and
    share all words by them. No target exceeds ``max_repeats`` times its
    source; what that leaves over goes to the others by weight. Sources
    are filled in the order in which they reach that limit, so one pass of
    running sums settles every target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double"))
    most = F.col("source_size") * max_repeats
    by_limit = Window.orderBy((most / F.col("weight")), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    open_words = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = weighed.withColumns({"level": open_words / open_weight, "most": most})
    free = F.when(F.col("most") > F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), F.col("level")))
    shared = F.min(free).over(everything)["level"]
    target = F.when(free.isNull(), F.col("most")).otherwise(shared * F.col("weight"))
    return level.select("source", "source_size", target.cast("double").alias("target"))


def _next_bucket(sizes: DataFrame, found: DataFrame, level: int) -> DataFrame:
    """``found`` with each source's open bucket narrowed to the finer bucket in which its budget ends."""
    shift = HASH_BITS - LEVEL_BITS * (level + 1)
    bucket = F.shiftright(F.col("place"), shift)
    inside = sizes.alias("s").join(
        found.select(F.col("source").alias("of"), "bucket", "missing").alias("f"),
        F.col("s.source").eqNullSafe(F.col("of")) & (F.shiftright(F.col("place"), shift + LEVEL_BITS) == F.col("f.bucket")),
    )
    sums = inside.groupBy("of", "missing", bucket.alias("next")).agg(F.sum("size").alias("words"))
    running = Window.partitionBy("of").orderBy("next")
    ends = sums.withColumn("sum", F.sum("words").over(running)).filter(F.col("sum") >= F.col("missing"))
    first = ends.groupBy("of").agg(F.min_by(F.struct("next", "words", "sum", "missing"), "next").alias("e"))
    narrowed = first.select(
        "of", F.col("e.next").alias("bucket"), (F.col("e.missing") - F.col("e.sum") + F.col("e.words")).alias("missing"), F.col("e.words").alias("words")
    )
    return narrowed.withColumnRenamed("of", "source")


def mix_plan(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How often each source is taken: ``copies`` in whole, and once more each row whose place is below ``below``.

    ``sizes`` has ``source``, ``size`` and ``place``. The document in which
    a budget ends is taken if that brings the source nearer to its target.
    """
    spark = sizes.sparkSession
    targets = source_targets(sizes, weights, max_repeats)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    targets = cut_lineage(spark, targets.withColumn("copies", copies), "mix-targets")
    missing = F.col("target") - F.col("copies") * F.col("source_size")
    found = targets.select("source", F.lit(0).cast("long").alias("bucket"), missing.alias("missing")).filter(F.col("missing") > 0)
    for level in range(LEVELS):
        found = cut_lineage(spark, _next_bucket(sizes, found, level), "mix-buckets")
    take_last = F.col("missing") * 2 >= F.col("words")
    below = found.select(F.col("source").alias("of"), (F.col("bucket") + take_last.cast("long")).alias("below"))
    return targets.join(below, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("below", F.lit(0).cast("long")).alias("below")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    max_repeats: int = 3,
    source: str = "source",
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies``: how often the mix takes the row.

    A size is a number of words. The same rows give the same mix in any
    run. Equal rows are taken alike. A null source is a source of its own;
    null and empty texts have size 0 and are taken as their hash says.
    Columns that already have the new names are replaced, all others are kept.
    """
    names = free_names(docs, "mix_place", "mix_source", "whole", "below")
    mix_place, mix_source, whole, below = names
    at = place(F.col(key), F.coalesce(F.col(text), F.lit("")))
    sized = docs.drop("source_size", "target", "copies").withColumns({"size": word_count(F.col(text)), mix_place: at})
    slim = sized.select(F.col(source).alias("source"), "size", F.col(mix_place).alias("place"))
    plan = mix_plan(cut_lineage(docs.sparkSession, slim, "mix-sizes"), weights, max_repeats)
    plan = plan.select(F.col("source").alias(mix_source), "source_size", "target", F.col("copies").alias(whole), F.col("below").alias(below))
    return (
        sized.join(plan, F.col(source).eqNullSafe(F.col(mix_source)))
        .withColumn("copies", F.col(whole) + (F.col(mix_place) < F.col(below)).cast("int"))
        .drop(*names)
    )
