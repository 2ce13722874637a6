"""Keyword jobs: the RAKE steps one by one, per-comment keywords and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.functions.text import community
from chorus.operators import keywords as K
from chorus.operators import records
from chorus.plans import inputs
from chorus.session import cut_lineage, work_dir


def _stops(spark, data_dir):
    return inputs.table(spark, data_dir, "stop_words")


def sentence_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.sentence_split(inputs.valid_comments(spark, data_dir))


def tokenize_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.tokenize_lowercase(sentence_split(spark, data_dir))


def content_word_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.content_word_flag(tokenize_lowercase(spark, data_dir), _stops(spark, data_dir))


def candidate_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.candidate_phrases(content_word_flag(spark, data_dir))


def word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.word_scores(candidate_phrases(spark, data_dir))


def phrase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.phrase_scores(candidate_phrases(spark, data_dir))


def ranked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.ranked_phrases(phrase_scores(spark, data_dir)).select(
        "id", "phrase", "score", F.col("rank").cast("int")
    )


def comment_keywords(spark: SparkSession, data_dir: str, comments: DataFrame | None = None):
    """(id, keywords) for every valid comment."""
    comments = comments if comments is not None else inputs.valid_comments(spark, data_dir)
    return K.extract_keywords(comments, _stops(spark, data_dir))


def top_keywords_per_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    return comment_keywords(spark, data_dir)


def explode_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.explode_keywords(comment_keywords(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.keyword_counts(explode_keywords(spark, data_dir)).select(
        "keyword", "qty", "first_id"
    )


def top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.top_keywords(K.keyword_counts(explode_keywords(spark, data_dir)))


def top_keywords_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report, from the raw landing to a stored report table.

    Undecodable records go to quarantine, the per-comment keywords are
    stored (and re-read, which also cuts the lineage), and the top ten is
    written as the report table.
    """
    log = inputs.comment_log(spark, data_dir)
    records.undecodable(log).write.parquet(work_dir(spark, "quarantine/comments"))
    kw_path = work_dir(spark, "comment_keywords")
    K.extract_keywords(records.comment_dedupe(log), _stops(spark, data_dir)).write.parquet(
        kw_path
    )
    stored = spark.read.parquet(kw_path)
    report_path = work_dir(spark, "top_keywords_report")
    K.top_keywords(K.keyword_counts(K.explode_keywords(stored))).write.parquet(report_path)
    return spark.read.parquet(report_path)


def _first_with_keywords(
    spark: SparkSession, data_dir: str, arrivals: DataFrame, comments: DataFrame, n: int
) -> DataFrame:
    """The first ``n`` arrivals whose comment has keywords, with them: they hold at least ``n`` updates."""
    kw = comment_keywords(spark, data_dir, comments).where(F.size("keywords") > 0)
    first = records.first_in_arrival_order(arrivals.join(kw, "id"), n)
    return cut_lineage(spark, first, "first-keywords")


def keyword_report_limited(spark: SparkSession, data_dir: str, n: int = 9459) -> DataFrame:
    """Top ten over the first ``n`` keyword updates in arrival order.

    Every stored record (producer retries included) is one arrival with
    the keywords of its id; its array elements are updates in (seq, pos)
    order. Most arrivals hold an update or two, so the first ``n`` of them
    nearly always hold enough; only if not are the keywords of all
    comments extracted.
    """
    log = inputs.comment_log(spark, data_dir)
    arrivals = records.comment_projection(log).select(*records.POSITION, "id")
    near = cut_lineage(spark, records.first_in_arrival_order(arrivals, n).drop("seq"), "first-arrivals")
    first = _first_with_keywords(spark, data_dir, near, records.comments_of(log, near), n)
    held = first.agg(F.sum(F.size("keywords"))).first()[0] or 0
    if held < n and near.count() == n:
        first = _first_with_keywords(spark, data_dir, arrivals, records.comment_dedupe(log), n)
    updates = first.select("seq", F.posexplode("keywords").alias("pos", "keyword"))
    w = Window.orderBy("seq", "pos")
    numbered = updates.withColumn("u", F.row_number().over(w) - 1).where(F.col("u") < n)
    counts = numbered.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("qty"), F.min("u").alias("first_id")
    ).withColumn("first_pos", F.lit(0))
    return K.top_keywords(counts)


def top_keywords_by_subreddit(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    comments = inputs.valid_comments(spark, data_dir)
    kw = K.extract_keywords(comments, _stops(spark, data_dir))
    exploded = K.explode_keywords(kw).join(
        comments.select("id", community(F.col("subreddit")).alias("community")), "id"
    )
    return K.top_keywords_by_group(exploded, "community", n)


def keyword_sentiment(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` most held keywords within each lexicon sentiment class."""
    from chorus.operators import sentiment as S

    comments = inputs.valid_comments(spark, data_dir)
    kw = K.extract_keywords(comments, _stops(spark, data_dir))
    classes = S.sentiment_classify(comments, inputs.table(spark, data_dir, "sentiment_lexicon"))
    exploded = K.explode_keywords(kw).join(classes.hint("merge"), "id")
    return K.top_keywords_by_group(exploded, "sentiment", n)


def keyword_trend_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many comments of each UTC day hold a keyword, and the change from the day before."""
    day = F.expr("date_from_unix_date(cast(floor(unix_micros(produced_at) / 86400000000) as int))")
    days = inputs.valid_comments(spark, data_dir).select("id", day.alias("day"))
    counts = explode_keywords(spark, data_dir).select("id", "keyword").join(days, "id").groupBy("day", "keyword").agg(
        F.count("*").alias("qty")
    )
    earlier = Window.partitionBy("keyword").orderBy("day")
    was_yesterday = F.lag("day").over(earlier) == F.date_sub("day", 1)
    before = F.when(was_yesterday, F.lag("qty").over(earlier)).otherwise(0)
    return counts.withColumn("change", F.col("qty") - before)
