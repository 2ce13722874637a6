"""Declared schemas of every record the jobs read or write.

Schemas are fixed and passed to every reader; nothing is inferred.
"""

from pyspark.sql import types as T

COMMENT_FIELDS = ["subreddit", "body", "controversiality", "score"]

# A raw CSV record: the four text fields named by the file header.
CSV_COMMENT = T.StructType([T.StructField(c, T.StringType()) for c in COMMENT_FIELDS])

# The landed comment stream, one row per stored record.
COMMENT_LOG = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("controversiality", T.StringType()),
        T.StructField("score", T.StringType()),
        T.StructField("corrupt_record", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("produced_at", T.TimestampType()),
    ]
)

# A decoded comment record as published on a comment stream.
COMMENT_RECORD = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("id", T.LongType()),
    ]
    + [T.StructField(c, T.StringType()) for c in COMMENT_FIELDS]
)

# Labels written by an outside sentiment service.
SENTIMENT_OUT = T.StructType(
    [
        T.StructField("msg_key", T.StringType()),
        T.StructField("sentiment", T.StringType()),
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("produced_at", T.TimestampType()),
    ]
)

LANG_SAMPLES = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

CSV_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("file_text", T.StringType()),
    ]
)

LANG_NAMES = T.StructType(
    [T.StructField("code", T.StringType()), T.StructField("name", T.StringType())]
)

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SENTIMENT_LEXICON = T.StructType(
    [T.StructField("word", T.StringType()), T.StructField("polarity", T.IntegerType())]
)

KEYWORD_RECORD = T.StructType(
    [
        T.StructField("log_partition", T.IntegerType()),
        T.StructField("log_offset", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("keywords", T.ArrayType(T.StringType())),
    ]
)

TABLES = {
    "comment_log": COMMENT_LOG,
    "sentiment_out": SENTIMENT_OUT,
    "lang_samples": LANG_SAMPLES,
    "csv_files": CSV_FILES,
    "lang_names": LANG_NAMES,
    "stop_words": STOP_WORDS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
}
