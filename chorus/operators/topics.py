"""Groups of comments that use the same words.

A comment is a vector of its words, weighted by how rare they are among all
comments. Topics are found by k-means on the directions of these vectors.
Weights are whole millionths, so sums don't depend on the order in which
tasks end, and the same input gives the same topics.

Each turn of k-means over all comments shuffles a row for every comment. So
the centres settle on some of the comments first, and few turns over all of
them are left.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.sizing import LOOKUP_ROW_LIMIT
from chorus.session import cut_lineage

UNIT = 1_000_000  # the length of a vector
START_COMMENTS = 5_000  # the first centres come from so many comments; more comments then correct them
SETTLING_COMMENTS = 20_000  # about so many comments correct them before all comments do
MOST_TURNS = 50


def word_vectors(words: DataFrame) -> DataFrame:
    """(id, word, weight) from a row (``id``, ``word``) for each word of each comment.

    A weight is the word's count times the logarithm of all comments over
    those with the word, scaled so that a comment's vector has length
    ``UNIT``. Words that all comments have weigh nothing and have no row.
    """
    counts = cut_lineage(words.sparkSession, words.groupBy("id", "word").agg(F.count("*").alias("n")), "comment-words")
    comments = counts.select("id").distinct().count()
    held = counts.groupBy("word").agg(F.count("*").alias("held")).where(F.col("held") < comments)
    rare = counts.join(held, "word").withColumn("weight", F.col("n") * F.log(F.lit(float(comments)) / F.col("held")))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy("id")))
    return rare.select("id", "word", F.round(F.col("weight") / length * UNIT).cast("long").alias("weight"))


def _first_topics(vectors: DataFrame, k: int) -> DataFrame:
    """(id, topic) for ``START_COMMENTS`` comments, chosen by a hash of their ids."""
    some = vectors.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(START_COMMENTS)
    # A word is repeated by its weight, so that hashed counts are close to the weights.
    repeated = F.expr(f"array_repeat(word, cast(ceil(weight * 20 / {UNIT}) as int))")
    texts = vectors.join(some, "id").groupBy("id").agg(F.sort_array(F.flatten(F.collect_list(repeated))).alias("words"))
    # One sorted part: k-means starts from rows by their place.
    texts = cut_lineage(vectors.sparkSession, texts.repartition(1).sortWithinPartitions("id"), "first-comments").coalesce(1)
    if texts.isEmpty():
        return texts.select("id", F.lit(0).alias("topic"))
    hashed = HashingTF(numFeatures=1 << 15, inputCol="words", outputCol="features").transform(texts)
    model = KMeans(k=k, seed=1, distanceMeasure="cosine", initSteps=5).fit(hashed)
    return model.transform(hashed).select("id", F.col("prediction").alias("topic"))


def _centres(vectors: DataFrame, topics: DataFrame, k: int) -> DataFrame:
    """(word, held, centre): the comments with the word, and its weight in the centre of each topic."""
    sums = [F.coalesce(F.sum(F.when(F.col("topic") == t, F.col("weight"))), F.lit(0)).alias(f"t{t}") for t in range(k)]
    words = vectors.join(topics, "id").groupBy("word").agg(F.count("*").alias("held"), *sums)
    total = cut_lineage(vectors.sparkSession, words, "topic-sums")
    lengths = total.agg(*[F.sqrt(F.sum(F.col(f"t{t}").cast("double") ** 2)) for t in range(k)]).first()
    parts = [F.round(F.col(f"t{t}") * (UNIT / lengths[t])).cast("long") if lengths[t] else F.lit(0).cast("long") for t in range(k)]
    return total.select("word", "held", F.array(*parts).alias("centre"))


def _least_held(centres: DataFrame, most: int) -> int:
    """A power of two so that at most ``most`` words are in that many comments or more."""
    steps = [1 << i for i in range(63)]
    counts = centres.agg(*[F.count(F.when(F.col("held") >= step, 1)) for step in steps]).first()
    return next(step for step, n in zip(steps, counts) if n <= most)


def _nearest(vectors: DataFrame, centres: DataFrame, k: int, most: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """(id, topic): the topic whose centre has the largest product with the comment, the first in a tie.

    The ``most`` words at most that the most comments hold go to every task, so
    their products are added up before the shuffle. Only rare words are joined
    by a shuffle; there are many of them, but few in each comment.
    """
    least = _least_held(centres, most)
    common = F.broadcast(centres.where(F.col("held") >= least).select("word", "centre"))
    # A comment with new words only keeps its row, and has no product with any centre.
    products = vectors.join(common, "word", "left").select("id", "weight", "centre")
    if least > 1:
        rare = vectors.join(common, "word", "left_anti").join(centres.where(F.col("held") < least), "word")
        products = products.unionByName(rare.select("id", "weight", "centre"))
    sums = [F.coalesce(F.sum(F.col("weight") * F.col("centre")[t]), F.lit(0)) for t in range(k)]
    found = products.groupBy("id").agg(F.array(*sums).alias("products"))
    return found.select("id", (F.array_position("products", F.array_max("products")) - 1).cast("int").alias("topic"))


def _settle(vectors: DataFrame, centres: DataFrame, k: int, settled: float) -> tuple[DataFrame, DataFrame]:
    """Topics of all comments in ``vectors`` and their centres, from the ``centres`` to start with."""
    spark = vectors.sparkSession
    topics = cut_lineage(spark, _nearest(vectors, centres, k), "topics")
    n = topics.count()
    for _ in range(MOST_TURNS):
        centres = _centres(vectors, topics, k)
        nearest = _nearest(vectors, centres, k).withColumnRenamed("topic", "next")
        moves = cut_lineage(spark, topics.join(nearest, "id"), "topics")
        if moves.where(F.col("topic") != F.col("next")).count() <= n * (1 - settled):
            break
        topics = moves.select("id", F.col("next").alias("topic"))
    return topics, centres


def comment_topics(comments: DataFrame, words: DataFrame, k: int = 20, settled: float = 0.99) -> tuple[DataFrame, DataFrame]:
    """Topics of comments, and the weights of words in each topic.

    The first table is (id, topic) for every row of ``comments``, with topics
    from 0 to ``k`` - 1. A comment without words in ``words``, or with such
    words only as all comments have, has none. The second is (word, centre),
    with one weight per topic. Comments change topics until at least the
    share ``settled`` of them are in the topic with the nearest centre.
    """
    spark = comments.sparkSession
    vectors = cut_lineage(spark, word_vectors(words), "word-vectors")
    centres = _centres(vectors, _first_topics(vectors, k), k)
    share = vectors.select("id").distinct().count() // SETTLING_COMMENTS
    if share > 1:
        some = cut_lineage(spark, vectors.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0), "settling-vectors")
        centres = _settle(some, centres, k, settled)[1]
    topics, centres = _settle(vectors, centres, k, settled)
    return comments.select("id").join(topics, "id", "left"), centres.select("word", "centre")


def main_words(centres: DataFrame, n: int = 10) -> DataFrame:
    """(topic, rank, word, weight): the ``n`` heaviest words of each topic, ties by the alphabet."""
    weights = centres.select("word", F.posexplode("centre").alias("topic", "weight")).where("weight > 0")
    order = Window.partitionBy("topic").orderBy(F.desc("weight"), "word")
    ranked = weights.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("topic", "rank", "word", (F.col("weight") / UNIT).alias("weight"))
