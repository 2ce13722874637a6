"""Communities whose comments share keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = 500  # so many communities of one keyword meet all others in one task


def fraction(above: Column, below: Column) -> Column:
    """A key that orders positive fractions exactly, equal for equal ones.

    It is the long division of ``above`` by ``below`` with 45 decimal places.
    Two fractions whose ``below`` is under 10^19 can't agree in so many
    places without being equal.
    """
    number = lambda x: x.cast("decimal(38,0)")
    divide = lambda done, x: F.struct(F.concat(done, F.array(F.call_function("div", x, number(below)))).alias("places"), number(x % number(below)).alias("rest"))
    start = divide(F.array().cast("array<bigint>"), number(above))
    more = F.aggregate(F.array(*[F.lit(i) for i in range(5)]), start, lambda a, _: divide(a["places"], number(a["rest"] * F.lit(10**9).cast("decimal(10,0)"))))
    return more["places"]


def related_communities(held: DataFrame, n: int = 5) -> DataFrame:
    """(community, rank, related, similarity): the ``n`` others with the most similar keywords.

    ``held`` has a row (``community``, ``keyword``) for each keyword of each
    comment. Similarity is the cosine of the comments per keyword. Ties go to
    the name that is smaller in byte order. A keyword that many communities
    share is dealt over as many tasks as its pairs need.
    """
    profile = held.groupBy("community", "keyword").agg(F.count("*").alias("n")).checkpoint()
    norms = profile.groupBy("community").agg(F.sum(F.col("n") * F.col("n")).alias("norm")).checkpoint()
    shared = profile.groupBy("keyword").agg(F.count("*").alias("communities")).where("communities > 1")
    parts = F.ceil(F.col("communities") / PART).cast("int")
    known = profile.join(shared.withColumn("parts", parts), "keyword")
    left = known.select("keyword", F.pmod(F.hash("community"), "parts").alias("part"), F.col("community").alias("a"), F.col("n").alias("n_a"))
    right = known.select("keyword", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("community").alias("b"), F.col("n").alias("n_b"))
    pairs = left.join(right, ["keyword", "part"]).where("a < b").groupBy("a", "b").agg(F.sum(F.col("n_a") * F.col("n_b")).alias("dot"))
    # The product is the same in both directions.
    both = pairs.select(F.inline(F.array(F.struct(F.col("a").alias("community"), F.col("b").alias("related"), "dot"), F.struct(F.col("b").alias("community"), F.col("a").alias("related"), "dot"))))
    norm = lambda of, name: norms.select(F.col("community").alias(of), F.col("norm").alias(name))
    scored = both.join(norm("community", "own"), "community").join(norm("related", "other"), "related")
    # Within a community, the squared cosines share one factor, so the rest of the fraction gives the order.
    exact = F.col("dot").cast("decimal(19,0)")
    order = Window.partitionBy("community").orderBy(F.desc("closeness"), "related")
    ranked = scored.withColumn("closeness", fraction(exact * exact, F.col("other"))).withColumn("rank", F.row_number().over(order).cast("int"))
    cosine = F.least(F.col("dot") / F.sqrt(F.col("own").cast("double") * F.col("other")), F.lit(1.0))
    return ranked.where(F.col("rank") <= n).select("community", "rank", "related", cosine.alias("similarity"))
