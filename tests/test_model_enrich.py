from chorus.operators.model_enrich import model_enrich
from chorus.plans import inputs, sentiment_jobs


def make_factory():
    """A scorer factory defined in a function, so it ships with the task."""

    def factory():
        def score(text):
            if text == "boom":
                raise ValueError("cannot score")
            return "long" if len(text or "") > 5 else "short"

        return score

    return factory


def test_failing_row_gets_fallback(spark):
    df = spark.createDataFrame([(1, "hello world"), (2, "boom"), (3, "hi")], "id long, body string")
    out = {r.id: (r.label, r.error) for r in model_enrich(df, make_factory()).collect()}
    assert out[1] == ("long", None)
    assert out[2][0] == "undefined" and "cannot score" in out[2][1]
    assert out[3] == ("short", None)


def test_keeps_every_row_and_column(spark, sf01):
    comments = spark.read.parquet(f"{sf01}/comment_log.parquet").select("id", "body")
    out = model_enrich(comments, make_factory())
    assert out.count() == comments.count()
    assert out.columns == ["id", "body", "label", "error"]


def test_no_label_counts_as_a_failure(spark):
    df = spark.createDataFrame([(1, "x")], "id long, body string")
    row = model_enrich(df, lambda: lambda text: None, fallback="none").first()
    assert row.label == "none" and row.error


def test_lexicon_model_gives_the_class_of_the_sql_rule(spark, sf01):
    got = {r.id: r for r in sentiment_jobs.model_enrich_labels(spark, sf01).collect()}
    want = {r.id: r.sentiment for r in sentiment_jobs.sentiment_classify(spark, sf01).collect()}
    body = {r.id: r.body for r in inputs.valid_comments(spark, sf01).collect()}
    assert got.keys() == want.keys()
    for i, r in got.items():
        if any(c.isalpha() for c in body[i] or ""):
            assert (r.label, r.error) == (want[i], None)
        else:
            assert r.label == "undefined" and r.error
