import datetime as dt
import re

import pyarrow.parquet as pq

from chorus.operators import keywords as K
from chorus.operators import records
from chorus.operators.labels import sentiment_label_latest
from chorus.schemas import COMMENT_LOG, SENTIMENT_OUT
from chorus.sources.comment_store import CommentStore, mentions
from tests.conftest import rows

NOON = dt.datetime(2030, 4, 1, 12)
USER = "u/some.one"


def made_up_records():
    """Made-up comments: some name the user, in one of several copies or in a broken record."""
    bodies = ["green tea. old kettle", "Ask U/Some.One about green tea", "u/some.one-else likes tea", "u/someXone sells kettles", None, "old kettle"]
    log = [(i % 40, "r/tea", bodies[i % 40 % 6], "0", "1", None, 0, i, NOON) for i in range(60)]
    log += [(5, "r/tea", "(u/some.one) once more", "0", "1", None, 0, 70, NOON), (6, None, None, None, None, "<u/SOME.ONE", 0, 71, NOON)]
    log += [(90, None, None, None, None, "<<broken>>", 0, 72, NOON), log[3]]
    labels = [(str(i % 45), ["positive", "mixed", "neutral"][i % 7 % 3], 0, i, NOON) for i in range(80)] + [("none", "mixed", 0, 99, NOON)]
    return log, labels


def counts_of(spark, log, labels, stops):
    log, labels = spark.createDataFrame(log, COMMENT_LOG), spark.createDataFrame(labels, SENTIMENT_OUT)
    found = K.keyword_counts(K.explode_keywords(K.extract_keywords(records.comment_dedupe(log), stops)))
    judged = sentiment_label_latest(labels).groupBy("sentiment").count()
    return sorted([("keyword", r.keyword, r.qty) for r in found.collect()] + [("sentiment", *r) for r in judged.collect()], key=repr)


def test_a_forgotten_user_leaves_no_trace(spark):
    log, labels = made_up_records()
    stops = spark.createDataFrame([("about",), ("the",)], "word string")
    store = CommentStore(spark, stops, parts=5)
    land = lambda log, labels: store.land(spark.createDataFrame(log, COMMENT_LOG), spark.createDataFrame(labels, SENTIMENT_OUT))
    land(log[30:], labels[:50])  # later copies first
    land(log[:35], labels[40:])
    assert rows(store.counts()) == counts_of(spark, log, labels, stops)

    name = re.compile(r"(?<![\w-])u/some\.one(?![\w-])", re.I | re.A)
    gone = {r[0] for r in log if name.search(r[2] or "") or name.search(r[5] or "")}
    assert {5, 6} < gone and 2 not in gone and 3 not in gone
    kept = [r for r in log if r[0] not in gone], [r for r in labels if r[0] not in set(map(str, gone))]
    want = counts_of(spark, *kept, stops)
    store.forget(USER)
    assert rows(store.counts()) == want
    assert {r.id for r in store.read("comments").collect()} == {r[0] for r in kept[0] if r[5] is None}
    assert [r.corrupt_record for r in store.read("quarantine").distinct().collect()] == ["<<broken>>"]
    folder = store.root.removeprefix("file:")
    for table in ("comments", "quarantine", "keyword", "sentiment"):
        assert not gone & set(pq.read_table(f"{folder}/{table}/", columns=["id"]).column("id").to_pylist())

    store.forget(USER)
    land(log, labels)  # landed again: erased comments stay out, others count once
    assert rows(store.counts()) == want
    store.forget("u/nobody")
    assert rows(store.counts()) == want


def test_names_within_longer_names_do_not_count(spark):
    texts = {"u/some.one": True, "(U/SOME.ONE)": True, "éu/some.oneé": True, "xu/some.one": False, "u/some.one_": False, "-u/some.one": False, "u/some-one": False, None: False}
    found = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.found for r in found.select("t", mentions(found.t, USER).alias("found")).collect()} == texts
