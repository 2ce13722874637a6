"""RAKE keyword extraction as table operators.

Rapid Automatic Keyword Extraction (Rose, Engel, Cramer and Cowley, 2010),
with every statistic computed within one comment. The work is done on long
tables keyed by comment ``id``: sentences, tokens, phrases and word scores
are rows, and every window or group below is keyed by ``id`` first. The
input comments are expected hash-partitioned by ``id`` (``comment_dedupe``
leaves them so), which lets all of these steps run without another
shuffle, unless a part holds too much text for one task; only the final
keyword count regroups by keyword, after a map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast, bounded_texts

# Sentence delimiters, one character each: line feed, tab, backslash,
# . ! ? , ; : " ( ) ' and the right single quotation mark U+2019 and the
# en dash U+2013. Hyphen, brackets and carriage return do not delimit.
SENTENCE_DELIMITERS = "[\\n\\t\\\\.!?,;:\"()'’–]"

# Characters up to U+0020 are trimmed from sentence ends; tokens split at
# runs of ASCII white space.
_LOW = r"[\x00-\x20]"
_ASCII_WS = r"[ \t\n\x0B\f\r]+"

MAX_PHRASE_WORDS = 5
MIN_WORD_CHARS = 1
KEYWORDS_PER_COMMENT = 2
TOP_KEYWORDS = 10

# Phrase scores are sums of fractions; ranking compares them rounded to
# this many decimals so that equal sums tie whatever their last bit.
SCORE_DECIMALS = 9


def sentence_split(comments: DataFrame) -> DataFrame:
    """(id, sentence_pos, sentence): body pieces between delimiters.

    Trailing empty pieces are dropped, so a body of delimiters only gives
    no row while an empty or null body gives one empty sentence.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    stripped = F.regexp_replace(body, f"{SENTENCE_DELIMITERS}+\\z", "")
    pieces = F.when((stripped == "") & (body != ""), F.array().cast("array<string>")).otherwise(
        F.split(stripped, SENTENCE_DELIMITERS, -1)
    )
    texts = bounded_texts(comments.select("id", "body"), "id", "body")
    return texts.select("id", F.posexplode(pieces).alias("sentence_pos", "sentence"))


def tokenize_lowercase(sentences: DataFrame) -> DataFrame:
    """(id, sentence_pos, token_pos, token): lower-cased white-space tokens."""
    trimmed = F.regexp_replace("sentence", rf"\A{_LOW}+|{_LOW}+\z", "")
    return sentences.select(
        "id",
        "sentence_pos",
        F.posexplode(F.split(trimmed, _ASCII_WS, -1)).alias("token_pos", "token"),
    ).withColumn("token", F.lower("token"))


def stop_word_table(stop_words: DataFrame) -> DataFrame:
    """Distinct stop words that can match a token (letters a-z only)."""
    return (
        stop_words.select(F.col("word").alias("_stop"))
        .where(F.col("_stop").rlike(r"\A[a-z]+\z"))
        .distinct()
    )


def content_word_flag(
    tokens: DataFrame, stop_words: DataFrame, min_chars: int = MIN_WORD_CHARS
) -> DataFrame:
    """Adds ``is_content``: only letters a-z, long enough, not a stop word."""
    stops = bounded_broadcast(stop_word_table(stop_words))
    joined = tokens.join(stops, tokens["token"] == stops["_stop"], "left")
    content = (
        (F.length("token") >= min_chars)
        & F.col("token").rlike(r"\A[a-z]+\z")
        & F.col("_stop").isNull()
    )
    return joined.select(
        "id", "sentence_pos", "token_pos", "token", content.alias("is_content")
    )


def content_tokens(
    tokens: DataFrame, stop_words: DataFrame, min_chars: int = MIN_WORD_CHARS
) -> DataFrame:
    """Only the content tokens, with ``is_content`` true.

    The same rule as ``content_word_flag`` for pipelines that drop the
    other tokens anyway: the cheap letter test runs first and the stop
    words are removed with an anti join, so fewer rows reach the join.
    """
    stops = bounded_broadcast(stop_word_table(stop_words))
    letters = tokens.where(
        (F.length("token") >= min_chars) & F.col("token").rlike(r"\A[a-z]+\z")
    )
    return letters.join(stops, letters["token"] == stops["_stop"], "left_anti").select(
        "id", "sentence_pos", "token_pos", "token", F.lit(True).alias("is_content")
    )


def candidate_phrases(flagged: DataFrame, max_words: int = MAX_PHRASE_WORDS) -> DataFrame:
    """(id, sentence_pos, token_pos, phrase, n_words): runs of content words.

    Gaps and islands over the content tokens of a sentence, all with one
    window ordering (id, sentence_pos, token_pos), so Spark sorts once:

    * tokens of one run share ``island = token_pos - row_number``;
    * a token is among the last ``max_words`` of its run when the content
      token ``max_words`` places ahead belongs to another run;
    * the phrase starts at the first such token, and its words are that
      token and the following ones of the same run.
    """
    w = Window.partitionBy("id", "sentence_pos").orderBy("token_pos")
    content = flagged.where("is_content").select(
        "id",
        "sentence_pos",
        "token_pos",
        "token",
        (F.col("token_pos") - F.row_number().over(w)).alias("_island"),
    )
    island = F.col("_island")

    def same_run(k: int):
        return F.coalesce(F.lead("_island", k).over(w) == island, F.lit(False))

    in_tail = ~same_run(max_words)
    starts = (
        ~F.coalesce(F.lag("_island", 1).over(w) == island, F.lit(False))
        | same_run(max_words - 1)
    )
    following = [
        F.when(same_run(k), F.lead("token", k).over(w)) for k in range(1, max_words)
    ]
    n_words = sum((same_run(k).cast("int") for k in range(1, max_words)), F.lit(1))
    return (
        content.select(
            "id",
            "sentence_pos",
            "token_pos",
            (in_tail & starts).alias("_start"),
            F.concat_ws(" ", F.col("token"), *following).alias("phrase"),
            n_words.alias("n_words"),
        )
        .where("_start")
        .drop("_start")
    )


def _phrase_words(phrases: DataFrame) -> DataFrame:
    return phrases.select(
        "id",
        "sentence_pos",
        "token_pos",
        "phrase",
        "n_words",
        F.posexplode(F.split("phrase", " ")).alias("word_pos", "word"),
    )


def word_scores(phrases: DataFrame) -> DataFrame:
    """(id, word, freq, degree, score): degree over frequency per comment."""
    return (
        _phrase_words(phrases)
        .groupBy("id", "word")
        .agg(
            F.count(F.lit(1)).alias("freq"),
            F.sum("n_words").cast("long").alias("degree"),
        )
        .withColumn("score", F.col("degree") / F.col("freq"))
    )


def phrase_scores(phrases: DataFrame) -> DataFrame:
    """(id, phrase, score, first_pos): distinct phrases with summed word scores.

    Word scores come from a window over (id, word), so no join is needed.
    ``first_pos`` is the ordinal of the phrase's first occurrence among the
    comment's candidates in (sentence_pos, token_pos) order. The score sum
    is a plain aggregate; ranking compares scores rounded to
    ``SCORE_DECIMALS``, so the order of the additions cannot change a tie.
    """
    ww = Window.partitionBy("id", "word")
    words = _phrase_words(phrases).withColumn(
        "_wscore",
        F.sum("n_words").over(ww).cast("double") / F.count(F.lit(1)).over(ww),
    )
    scored = words.groupBy("id", "sentence_pos", "token_pos", "phrase").agg(
        F.sum("_wscore").alias("score")
    )
    wo = Window.partitionBy("id").orderBy("sentence_pos", "token_pos")
    ordinal = scored.withColumn("_ord", F.row_number().over(wo) - 1)
    return ordinal.groupBy("id", "phrase").agg(
        F.max("score").alias("score"), F.min("_ord").cast("int").alias("first_pos")
    )


def ranked_phrases(scored: DataFrame) -> DataFrame:
    """Adds ``rank``: 1 for the best phrase of each comment.

    Higher score first; an equal score goes to the phrase first seen later.
    """
    w = Window.partitionBy("id").orderBy(
        F.round("score", SCORE_DECIMALS).desc(), F.col("first_pos").desc()
    )
    return scored.withColumn("rank", F.row_number().over(w))


def best_phrases(ranked: DataFrame, k: int = KEYWORDS_PER_COMMENT) -> DataFrame:
    """(id, keywords) for comments that have phrases: rank 1..k, best first."""
    top = ranked.where(F.col("rank") <= k)
    return top.groupBy("id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "phrase"))), lambda x: x["phrase"]
        ).alias("keywords")
    )


def top_keywords_per_comment(
    comments: DataFrame, ranked: DataFrame, k: int = KEYWORDS_PER_COMMENT
) -> DataFrame:
    """(id, keywords) for every comment; ``[]`` when it has no phrase."""
    best = best_phrases(ranked, k)
    # Both sides are partitioned by id: a sort-merge join needs no exchange
    # and never ships a side whose size grows with the data.
    return comments.select("id").join(best.hint("merge"), "id", "left").select(
        "id",
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
    )


def rake_ranked(
    comments: DataFrame,
    stop_words: DataFrame,
    max_words: int = MAX_PHRASE_WORDS,
    min_chars: int = MIN_WORD_CHARS,
) -> DataFrame:
    """All phrases of every comment with score and rank."""
    tokens = tokenize_lowercase(sentence_split(comments))
    content = content_tokens(tokens, stop_words, min_chars)
    return ranked_phrases(phrase_scores(candidate_phrases(content, max_words)))


def extract_keywords(
    comments: DataFrame,
    stop_words: DataFrame,
    k: int = KEYWORDS_PER_COMMENT,
    max_words: int = MAX_PHRASE_WORDS,
    min_chars: int = MIN_WORD_CHARS,
) -> DataFrame:
    """(id, keywords): the best ``k`` RAKE phrases of each comment."""
    ranked = rake_ranked(comments, stop_words, max_words, min_chars)
    return top_keywords_per_comment(comments, ranked, k)


def explode_keywords(keywords: DataFrame) -> DataFrame:
    """(id, pos, keyword): one row per array element, none for ``[]``."""
    return keywords.select("id", F.posexplode("keywords").alias("pos", "keyword"))


def keyword_counts(exploded: DataFrame) -> DataFrame:
    """(keyword, qty, first_id, first_pos) over exploded keywords.

    The two keywords of a comment differ, so the row count per keyword is
    the number of comments. ``min_by`` keeps fixed-width buffers, so the
    aggregate stays a hash aggregate with a map-side partial step.
    """
    return exploded.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("qty"),
        F.min("id").alias("first_id"),
        F.min_by("pos", "id").alias("first_pos"),
    )


def top_keywords(counts: DataFrame, n: int = TOP_KEYWORDS) -> DataFrame:
    """(rank, keyword, qty): the ``n`` most held keywords, ties to the first seen.

    Ordered-limit planning keeps only each partition's best ``n`` rows
    before the final merge.
    """
    top = counts.orderBy(
        F.col("qty").desc(), "first_id", "first_pos", "keyword"
    ).limit(n)
    w = Window.orderBy(F.col("qty").desc(), "first_id", "first_pos", "keyword")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "keyword", "qty")


def top_keywords_by_group(
    exploded: DataFrame, group: str, n: int
) -> DataFrame:
    """(group, rank, keyword, qty): the ``n`` most held keywords per group.

    Counts are partially aggregated on (group, keyword) before the shuffle,
    and the per-group ranking uses a group-limited window, so a group that
    holds a large share of the rows sends only its count table, not its
    rows, to one task.
    """
    counts = exploded.groupBy(group, "keyword").agg(
        F.count(F.lit(1)).alias("qty"),
        F.min("id").alias("first_id"),
        F.min_by("pos", "id").alias("first_pos"),
    )
    w = Window.partitionBy(group).orderBy(
        F.col("qty").desc(), "first_id", "first_pos", "keyword"
    )
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select(group, "rank", "keyword", "qty")
    )
