"""A few comments that stand for most of what a community talks about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast
from chorus.session import cut_lineage


def community_digest(held: DataFrame, picks: int = 5) -> DataFrame:
    """(community, rank, id, represents): up to ``picks`` comments of each community.

    ``held`` has a row (``community``, ``id``, ``keywords``) for each comment,
    with at most two different keywords. A comment represents those of its
    community that share a keyword with it. Each pick is the comment that
    represents the most comments not yet represented, in a tie that with the
    smallest id; a community without such comments gets no further pick.

    Comments are never compared in pairs. All comments with the same keywords
    represent the same ones, so they are one row here, and the number
    represented follows from the comments that hold each keyword, less those
    that hold both.
    """
    spark = held.sparkSession
    named = held.where(F.col("community").isNotNull() & (F.size("keywords") > 0))
    sets = named.groupBy("community", F.array_sort("keywords").alias("keywords")).agg(F.count("*").alias("unseen"), F.min("id").alias("id"))
    sets = cut_lineage(spark, sets, "keyword-sets")
    digest = spark.createDataFrame([], sets.select("community", "id").schema).select("community", F.lit(0).alias("rank"), "id", F.lit(0).cast("long").alias("represents"))
    for rank in range(1, picks + 1):
        words = sets.withColumn("keyword", F.explode("keywords"))
        holders = words.groupBy("community", "keyword").agg(F.sum("unseen").alias("holders")).where("holders > 0")
        gains = words.join(holders, ["community", "keyword"]).groupBy("community", "keywords", "unseen", "id").agg(F.sum("holders").alias("holders"))
        counted_twice = F.when(F.size("keywords") == 2, F.col("unseen")).otherwise(0)
        gains = cut_lineage(spark, gains.withColumn("represents", F.col("holders") - counted_twice).drop("holders"), "digest-gains")
        best = gains.groupBy("community").agg(F.min(F.struct(-F.col("represents"), "id", "keywords")).alias("best"))
        best = cut_lineage(spark, best.select("community", "best.id", "best.keywords", (-F.col("best.col1")).alias("represents")), "digest-picks")
        if best.isEmpty():
            break
        digest = digest.unionByName(best.select("community", F.lit(rank).alias("rank"), "id", "represents"))
        seen = bounded_broadcast(best.select("community", F.col("keywords").alias("picked")))
        # Represented comments stay in the choice: they may represent others.
        sets = gains.drop("represents").join(seen, "community").withColumn(
            "unseen", F.when(F.arrays_overlap("keywords", "picked"), 0).otherwise(F.col("unseen"))
        ).drop("picked")
    return digest
