"""Jobs that read a data folder's tables and apply the text operators to all their rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.divergence import source_divergence as compare_sources
from chorus.llm.language_spans import fit_languages, with_languages
from chorus.llm.line_rules import apply_rules
from chorus.llm.near_duplicates import similar_documents
from chorus.llm.packing import pack_documents
from chorus.llm.page_text import main_texts
from chorus.llm.phrases import collocations
from chorus.llm.quality_model import fit_quality, quality_score
from chorus.llm.source_mix import mix_sources
from chorus.llm.token_counts import with_token_counts
from chorus.llm.toxicity import fit_severity, with_severity
from chorus.llm.vector_forest import nearest
from chorus.llm.warc import read_warc, write_warc
from chorus.session import work_dir
from chorus.sources.tables import read_table


def tokenizer(name: str) -> str:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without the rest of the page."""
    texts = main_texts(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by a model that never saw the labels of the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_quality(docs, read_table(spark, data_dir, "labels"), learn_from=~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), is_query=F.col("vec_id") % 20 == 0)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document, and whether rules on it and on repeated lines keep it."""
    ruled = apply_rules(read_table(spark, data_dir, "documents"))
    return ruled.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_left_words"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2,048 tokens."""
    _, layout = pack_documents(read_table(spark, data_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return layout.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).cast("long")
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), "source")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document, and which are longer than 2,048 tokens."""
    counted = with_token_counts(read_table(spark, data_dir, "documents"), tokenizer("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their four-word shingles."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=4, percent=85)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC archives, and list the records that reading them back gives."""
    folder = work_dir(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def document_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is expected to be, and which ones are."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_severity(docs, read_table(spark, data_dir, "labels"))
    return with_severity(docs, model).select("doc_id", "severity", "toxicity", "toxic")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, by a model that never saw the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labelled = with_languages(docs, fit_languages(docs, learn_from=~held_out))
    found = F.col("language.main").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.spans").alias("spans")
    return labelled.select("doc_id", held_out.alias("held_out"), *found)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return collocations(read_table(spark, data_dir, "documents"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of every language are apart in their words, and the words that set each apart."""
    return compare_sources(read_table(spark, data_dir, "documents"))
