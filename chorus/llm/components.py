"""Connected components of a link table, as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for all nodes of ``links`` (columns ``a`` and ``b``).

    Each step takes the smallest label among a node's neighbours, then
    that label's own label, so the steps needed grow with the logarithm of
    the longest chain. No links give no rows.
    """
    spark = links.sparkSession
    both = cut_lineage(spark, links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = cut_lineage(spark, both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "labels")
    while True:
        seen = labels.select(F.col("node").alias("b"), F.col("component").alias("low"))
        near = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("low").alias("low"))
        # A neighbour's neighbour is the node itself, so its own label is always among those seen.
        step = labels.join(near, "node").select("node", F.least("component", "low").alias("low"), F.col("component").alias("old"))
        onward = labels.select(F.col("node").alias("low"), F.col("component").alias("next"))
        new = step.join(onward, "low").select("node", F.least("low", "next").alias("component"), "old")
        new = cut_lineage(spark, new, "labels")
        if new.filter(F.col("component") != F.col("old")).isEmpty():
            return new.select("node", "component")
        labels = new.select("node", "component")
