import pytest
from pyspark.sql import functions as F

from chorus.operators import language as L
from chorus.operators import sentiment as S
from chorus.plans import language_jobs, sentiment_jobs
from tests.conftest import data_dir


def test_held_out_accuracy(spark, sf01):
    acc = language_jobs.language_detect_accuracy(spark, sf01).collect()
    assert sum(r.correct for r in acc) / sum(r.samples for r in acc) >= 0.9


def test_letterless_bodies_are_undefined(spark, sf01):
    profiles = language_jobs.fitted_profiles(spark, sf01)
    names = spark.read.parquet(f"{sf01}/lang_names.parquet")
    c = spark.createDataFrame(
        [(1, ""), (2, "12345 !!!"), (3, None), (4, "the cat and the dog were in the house")],
        "id long, body string",
    )
    got = {r.id: r.lang for r in L.language_enrich(c, profiles, names).collect()}
    assert got[1] == got[2] == got[3] == "undefined"
    assert got[4] == "English"


def test_name_lookup(spark):
    names = spark.createDataFrame(
        [("en", "English"), ("fr", "French"), ("de", "German"), ("es", "Spanish")],
        "code string, name string",
    )
    codes = spark.createDataFrame(
        [(1, "en"), (2, "fr"), (3, "xx"), (4, "zh-cn"), (5, None)], "id long, code string"
    )
    got = {r.id: r.lang for r in L.language_name_lookup(codes, names).collect()}
    assert got == {1: "English", 2: "French", 3: "undefined", 4: "undefined", 5: "undefined"}


def test_language_counts_laws(spark, sf01):
    counts = language_jobs.language_counts(spark, sf01)
    n = language_jobs.inputs.valid_comments(spark, sf01).count()
    assert counts.agg(F.sum("qty")).first()[0] == n


def test_sentiment_examples(spark, sf01):
    lex = spark.read.parquet(f"{sf01}/sentiment_lexicon.parquet")
    bodies = {
        1: ("I love this.", "positive"),
        2: ("This is terrible.", "negative"),
        3: ("It is not good.", "negative"),
        4: ("It isn't good.", "negative"),
        5: ("It isn’t good.", "negative"),
        6: ("Great idea. Awful result.", "mixed"),
        7: ("The train leaves at noon.", "neutral"),
        8: ("", "neutral"),
        9: (None, "neutral"),
        10: ("I LOVE it, not bad", "positive"),
        11: ("'good' stuff", "positive"),
    }
    c = spark.createDataFrame([(k, v[0]) for k, v in bodies.items()], "id long, body string")
    got = {r.id: r.sentiment for r in S.sentiment_classify(c, lex).collect()}
    assert got == {k: v[1] for k, v in bodies.items()}


def test_sentiment_counts_sum(spark, sf01):
    counts = sentiment_jobs.sentiment_counts(spark, sf01)
    n = sentiment_jobs.inputs.valid_comments(spark, sf01).count()
    assert counts.agg(F.sum("qty")).first()[0] == n


def test_trained_model_quality(spark, sf01):
    pred = sentiment_jobs.sentiment_model_train(spark, sf01)
    labels = sentiment_jobs.latest_labels(spark, sf01).select("id", F.col("sentiment").alias("label"))
    test = pred.where(F.pmod("id", F.lit(10)) == 0).join(labels, "id")
    acc = test.agg(F.avg((F.col("sentiment") == F.col("label")).cast("double"))).first()[0]
    top = test.groupBy("label").count().orderBy(F.desc("count")).first()[1] / test.count()
    assert acc >= 0.75 and acc >= top + 0.1


def test_limited_language_report_matches_full_numbering(spark, sf01):
    from chorus.plans import record_jobs

    seq = record_jobs.sequence_rekey(spark, sf01).where("seq < 5000")
    langs = language_jobs.enriched(spark, sf01).select("id", "lang")
    want = {r.lang: r["count"] for r in seq.join(langs, "id").groupBy("lang").count().collect()}
    got = {r.lang: r.qty for r in language_jobs.language_report_limited(spark, sf01).collect()}
    assert got == want and sum(got.values()) == 5000


def classify_reference(body, lexicon):
    """The sentiment rule written plainly, one comment at a time."""
    import re

    text = (body or "").lower().replace("’", "'")
    signs = set()
    for clause in re.split(r"[.!?,;:\n]", text):
        words = [w.strip("'") for w in re.findall(r"[a-z']+", clause)]
        words = [w for w in words if w]
        for i, w in enumerate(words):
            if w not in lexicon:
                continue
            before = words[max(0, i - 2):i]
            negated = any(p in ("not", "no", "never") or p.endswith("n't") for p in before)
            signs.add(-lexicon[w] if negated else lexicon[w])
    if 1 in signs and -1 in signs:
        return "mixed"
    if 1 in signs:
        return "positive"
    if -1 in signs:
        return "negative"
    return "neutral"


def test_classifier_matches_plain_rule_on_tables(spark, sf01):
    import os

    for folder in (sf01, os.path.join(os.path.dirname(sf01), "odd")):
        lex = {r.word.lower(): r.polarity for r in spark.read.parquet(f"{folder}/sentiment_lexicon.parquet").collect()}
        comments = sentiment_jobs.inputs.valid_comments(spark, folder)
        got = {r.id: r.sentiment for r in sentiment_jobs.sentiment_classify(spark, folder).collect()}
        bodies = {r.id: r.body for r in comments.select("id", "body").collect()}
        bad = [i for i, b in bodies.items() if classify_reference(b, lex) != got[i]]
        assert not bad, bad[:5]


def test_crosstab_laws(spark, sf01):
    from chorus.functions.text import community

    comments = sentiment_jobs.inputs.valid_comments(spark, sf01)
    per_comm = {
        r.community: r["count"]
        for r in comments.groupBy(community(F.col("subreddit")).alias("community")).count().collect()
    }
    by_lang = {}
    for r in language_jobs.language_by_subreddit(spark, sf01).collect():
        by_lang[r.community] = by_lang.get(r.community, 0) + r.qty
    assert by_lang == per_comm
    shares = {}
    for r in sentiment_jobs.sentiment_by_subreddit(spark, sf01).collect():
        shares[r.community] = shares.get(r.community, 0.0) + r.share
    assert all(abs(v - 1.0) < 1e-9 for v in shares.values()) and shares.keys() == per_comm.keys()
    per_class = {r.sentiment: r.qty for r in sentiment_jobs.sentiment_counts(spark, sf01).collect()}
    sums = {}
    for r in sentiment_jobs.sentiment_by_language(spark, sf01).collect():
        sums[r.sentiment] = sums.get(r.sentiment, 0) + r.qty
    assert sums == per_class


def test_controversiality_rules(spark, sf01):
    import re

    classes = {r.id: r.sentiment for r in sentiment_jobs.sentiment_classify(spark, sf01).collect()}
    want = {}
    for r in sentiment_jobs.inputs.valid_comments(spark, sf01).collect():
        w = want.setdefault(classes[r.id], {"comments": 0, "controversial": 0, "scores": []})
        w["comments"] += 1
        if r.controversiality is not None and r.controversiality.strip(" \t\n\x0b\f\r") == "1":
            w["controversial"] += 1
        s = (r.score or "").strip(" \t\n\x0b\f\r") if r.score is not None else None
        if s is not None and re.fullmatch(r"-?[0-9]+", s):
            w["scores"].append(int(s))
    got = {r.sentiment: r for r in sentiment_jobs.controversiality_by_sentiment(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.comments, g.controversial, g.scored) == (w["comments"], w["controversial"], len(w["scores"]))
        if w["scores"]:
            assert (g.min_score, g.max_score) == (min(w["scores"]), max(w["scores"]))
            assert abs(g.avg_score - sum(w["scores"]) / len(w["scores"])) < 1e-9


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "sf0.1"])
def test_trained_model_agrees_with_unseen_labels(spark, sf):
    per_label = sentiment_jobs.sentiment_model_accuracy(spark, data_dir(sf)).collect()
    comments = sum(r.comments for r in per_label)
    share = sum(r.correct for r in per_label) / comments
    assert share >= 0.75 and share >= 0.1 + max(r.comments for r in per_label) / comments


def test_detection_sums_weights_per_language_and_ties_go_to_the_smaller_code(spark):
    profiles = spark.createDataFrame([("b", "abc", 2), ("a", "abc", 1), ("a", "bcd", 1), ("c", "xyz", 5)], "code string, gram string, weight int")
    said = spark.createDataFrame([(1, "abcd"), (2, "abc"), (3, "xyz abcd"), (4, "12"), (5, None)], "id long, body string")
    found = lambda p: {r.id: r.code for r in L.language_detect(said, p).collect()}
    assert found(profiles) == {1: "a", 2: "b", 3: "c", 4: None, 5: None}
    assert found(profiles.where("false")) == dict.fromkeys(range(1, 6))
