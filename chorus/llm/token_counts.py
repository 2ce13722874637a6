"""Count the tokens of whole texts with a public tokenizer's vocabulary.

Texts go to the tokenizer in Arrow batches and only lengths come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.llm.tokenizing import PieceEncoder, id_counts, json_encoder, vocabulary_text


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of ``text`` (null: 0) under a ``tokenizers`` JSON vocabulary."""

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lengths = PieceEncoder(json_encoder(vocabulary), id_counts)
        for column in columns:
            yield pa.array(map(sum, lengths(x.as_py() for x in column)), pa.int64())

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Null and empty texts have 0 of both. Columns that already have these
    names are replaced; repeated rows are each counted.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns(
        {"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": token_count(whole, vocabulary_text(tokenizer_file))}
    ).withColumn("over_limit", F.col("n_tokens") > limit)


ship_by_value(__name__)
