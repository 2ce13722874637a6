"""Turn a table of documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and is
written to the shared work folder before the next begins, so a lost
executor costs no finished stage. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.jobs import tokenizer
from chorus.llm.line_rules import apply_rules
from chorus.llm.near_duplicates import similar_documents
from chorus.llm.packing import pack_documents
from chorus.llm.quality_model import fit_quality, quality_score
from chorus.llm.source_mix import mix_sources
from chorus.session import cut_lineage
from chorus.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones takes for good."""
    model = fit_quality(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= 0.5)


def within_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the rules on words and repeats, without the lines that their source repeats."""
    left = {"text": F.col("left_text"), "n_chars": F.length("left_text").cast(docs.schema["n_chars"].dataType)}
    return apply_rules(docs).filter("kept").withColumns(left).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    first = similar_documents(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("first")).distinct()
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("first")), "left_semi").dropDuplicates(["doc_id", "text"])


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    times = F.explode(F.array_repeat(F.lit(True), F.col("copies")))
    return mix_sources(docs).filter(F.col("copies") > 0).select(*docs.columns, times.alias("time")).drop("time")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer("byte_bpe_50k.json"))[1]


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", within_rules),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
