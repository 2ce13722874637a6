"""Jobs on communities and on the words that their comments use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast
from chorus.functions.text import community
from chorus.operators import communities as C
from chorus.operators import digest as D
from chorus.operators import keywords as K
from chorus.operators import opinion_words as O
from chorus.operators import topics as T
from chorus.plans import inputs, keyword_jobs, sentiment_jobs
from chorus.session import work_dir


def related_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every community the five others whose comments are about the most similar things."""
    comments = inputs.valid_comments(spark, data_dir)
    named = comments.select("id", community(F.col("subreddit")).alias("community")).where("community is not null")
    keywords = K.explode_keywords(keyword_jobs.comment_keywords(spark, data_dir, comments))
    return C.related_communities(named.join(keywords, "id").select("community", "keyword"))


def community_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to five comments of every community that together stand for most of its discussion."""
    comments = inputs.valid_comments(spark, data_dir)
    named = comments.select("id", community(F.col("subreddit")).alias("community"))
    digest = D.community_digest(named.join(keyword_jobs.comment_keywords(spark, data_dir, comments), "id"))
    return comments.select("id", "body").join(bounded_broadcast(digest), "id").select("community", "rank", "id", "body", "represents")


def opinion_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the outside labels mark as positive or negative, stored as a lexicon too."""
    found = O.opinion_words(
        inputs.valid_comments(spark, data_dir), sentiment_jobs.latest_labels(spark, data_dir), inputs.table(spark, data_dir, "sentiment_lexicon")
    ).checkpoint()
    found.select("word", "polarity").write.parquet(work_dir(spark, "opinion_lexicon"))
    return found


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid comment with one of 20 topics; the main words of each topic are stored too."""
    comments = inputs.valid_comments(spark, data_dir)
    tokens = K.tokenize_lowercase(K.sentence_split(comments))
    words = K.content_tokens(tokens, inputs.table(spark, data_dir, "stop_words")).select("id", F.col("token").alias("word"))
    found, centres = T.comment_topics(comments, words)
    T.main_words(centres).write.parquet(work_dir(spark, "topic_words"))
    return found
