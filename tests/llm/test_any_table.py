"""Every text operator on tables without rows and on tables whose columns are named like its own."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from chorus.llm import jobs

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
TABLES = {
    "documents": DOCUMENTS,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
INNER = """all at batch below bucket bytes component copies count doc docs digest f fixed h host id in_text in_words is_query item key kind l label left line
    links mass missing most n node o of of_doc of_host page page_host part parts piece place q rank removed removed_lines score shard share size span start
    target template times total value weight whole word words x mix_place mix_source graded language severity n_words kept""".split()
JOBS = [
    jobs.page_texts, jobs.document_quality, jobs.nearest_embeddings, jobs.document_rules, jobs.packed_documents, jobs.near_duplicate_documents,
    jobs.page_archives, jobs.source_mix, jobs.document_tokens, jobs.document_severity, jobs.document_languages, jobs.phrase_collocations, jobs.source_divergence,
]


def documents(spark, n=60):
    """Made-up texts of two sources; every third is junk, every fifth holds an invented insult, and some are copies."""
    word = lambda i, k: "".join("etaoinsh"[(i * 31 + k * 7 + j * (k + 1)) % 8] for j in range(3 + k % 5))
    text = lambda i: " ".join("zwackel" if i % 5 == 0 and k % 9 == 0 else word(i, k) + "#" * (i % 3 == 0) for k in range(40))
    rows = [(i, text(i - i % 12 // 11), "en", "ab"[i % 2], 1) for i in range(n)] + [(n, None, None, None, None), (n + 1, "", "en", "a", 0)]
    return spark.createDataFrame(rows, DOCUMENTS)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.fixture(scope="module")
def clashing(spark, tmp_path_factory):
    folder, docs = str(tmp_path_factory.mktemp("clashing")), documents(spark)
    tables = {
        "documents": docs,
        "labels": docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"), (F.col("doc_id") % 5 == 0).cast("int").alias("toxic")),
        "pages": docs.select(F.col("doc_id").alias("page_id"), F.lit("http://a.example/").alias("url"), F.concat(F.lit("<p>"), "text").alias("html")),
        "embeddings": docs.select(F.col("doc_id").alias("vec_id"), F.array([(F.xxhash64("doc_id", F.lit(i)) % 100).cast("float") for i in range(8)]).alias("embedding")),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, "plain", f"{name}.parquet"))
        extra = {x: F.lit("mine") for x in INNER if x not in table.columns}
        table.withColumns(extra).write.parquet(os.path.join(folder, "more", f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda x: x.__name__)
def test_no_rows_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


@pytest.mark.parametrize("job", JOBS, ids=lambda x: x.__name__)
def test_columns_named_like_inner_ones_change_nothing(spark, clashing, job):
    plain, more = (job(spark, os.path.join(clashing, x)) for x in ("plain", "more"))
    assert plain.columns == more.columns
    assert sorted(map(repr, plain.collect())) == sorted(map(repr, more.collect()))


def test_pipeline_without_rows(spark, empty):
    assert corpus_pipeline.run(spark, empty).count() == 0


def test_every_stage_keeps_the_columns_of_its_documents(spark, clashing):
    folder = os.path.join(clashing, "more")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns and left.filter("whole != 'mine'").count() == 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() > 0
