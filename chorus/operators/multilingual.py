"""Keywords of comments in any language, by the stop words and letters of their own.

The keyword steps are those of ``keywords``; only the test for content
words differs. English has a stop-word list. For any other language the
words found in the most labelled samples serve as one, since words that
almost every text holds say little about any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast
from chorus.operators import keywords as K

STOP_WORDS_PER_LANGUAGE = 100
LIST_LANGUAGE = "en"
_LETTERS = r"\A[\p{L}\p{M}]+\z"


def language_stop_words(samples: DataFrame, stop_words: DataFrame, n: int = STOP_WORDS_PER_LANGUAGE) -> DataFrame:
    """(code, word): the English list, and for each other code of ``samples`` the ``n`` words in most samples."""
    texts = samples.where(F.col("text").isNotNull() & (F.col("code") != LIST_LANGUAGE))
    tokens = K.tokenize_lowercase(K.sentence_split(texts.select(F.struct("sample_id", "code").alias("id"), F.col("text").alias("body"))))
    held = tokens.where(F.col("token").rlike(_LETTERS)).select("id", "token").distinct()
    counts = held.groupBy(F.col("id.code").alias("code"), F.col("token").alias("word")).agg(F.count("*").alias("n"))
    most = Window.partitionBy("code").orderBy(F.desc("n"), "word")
    learned = counts.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= n)
    listed = stop_words.select(F.lit(LIST_LANGUAGE).alias("code"), "word").distinct()
    return listed.unionByName(learned.select("code", "word"))


def multilingual_keywords(comments: DataFrame, codes: DataFrame, stops: DataFrame, k: int = K.KEYWORDS_PER_COMMENT) -> DataFrame:
    """(id, code, keywords) for every comment; a null code takes the English stop words.

    ``codes`` has (id, code) and ``stops`` is that of ``language_stop_words``.
    """
    tokens = K.tokenize_lowercase(K.sentence_split(comments)).where(F.col("token").rlike(_LETTERS))
    coded = tokens.join(codes.hint("merge"), "id", "left").withColumn("of", F.coalesce("code", F.lit(LIST_LANGUAGE)))
    s = bounded_broadcast(stops).alias("s")
    content = coded.join(s, (F.col("of") == F.col("s.code")) & (F.col("token") == F.col("s.word")), "left_anti")
    flagged = content.select("id", "sentence_pos", "token_pos", "token", F.lit(True).alias("is_content"))
    ranked = K.ranked_phrases(K.phrase_scores(K.candidate_phrases(flagged)))
    return codes.join(K.top_keywords_per_comment(comments, ranked, k).hint("merge"), "id").select("id", "code", "keywords")
