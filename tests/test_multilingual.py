from chorus.operators import multilingual as M
from chorus.plans import inputs, keyword_jobs, language_jobs


def test_ascii_english_gets_the_usual_keywords(spark, sf01):
    usual = {r.id: r.keywords for r in keyword_jobs.top_keywords_per_comment(spark, sf01).collect()}
    body = {r.id: r.body or "" for r in inputs.valid_comments(spark, sf01).collect()}
    got = language_jobs.multilingual_keywords(spark, sf01).collect()
    assert {r.id for r in got} == usual.keys() and len(got) == len(usual)
    assert all(r.keywords == usual[r.id] for r in got if r.code in (None, "en") and body[r.id].isascii())


def test_words_of_most_samples_are_stop_words(spark):
    # Made-up samples and comments in an invented language.
    samples = spark.createDataFrame(
        [(1, "xx", "la pâra la"), (2, "xx", "la zum"), (3, "xx", None), (4, "en", "zum")], "sample_id long, code string, text string"
    )
    listed = spark.createDataFrame([("the",)], "word string")
    stops = M.language_stop_words(samples, listed, n=1)
    assert sorted(map(tuple, stops.collect())) == [("en", "the"), ("xx", "la")]
    comments = spark.createDataFrame([(1, "la pâra zum"), (2, "the la"), (3, None), (4, "the")], "id long, body string")
    codes = spark.createDataFrame([(1, "xx"), (2, None), (3, None), (4, "xx")], "id long, code string")
    got = {r.id: r.keywords for r in M.multilingual_keywords(comments, codes, stops).collect()}
    assert got == {1: ["pâra zum"], 2: ["la"], 3: [], 4: ["the"]}
