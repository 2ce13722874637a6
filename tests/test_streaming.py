import datetime as dt

import pytest

from chorus.operators import keywords as K
from chorus.operators import records
from chorus.schemas import COMMENT_LOG
from chorus.session import work_dir
from chorus.streaming import jobs
from chorus.streaming.io import BatchTable, run_available
from tests.conftest import rows

T0 = dt.datetime(2030, 4, 1)


def log_rows():
    """Made-up landed records: retries, replays across files, a corrupt record."""
    body = ["big data pipelines rock", "tea parties. tea parties", "plain text here", None, "12345"]
    out = []
    for off in range(30):
        cid = 100 + off % 12  # ids repeat: producer retries
        out.append((cid, "r/News ", body[cid % 5], "0", "1", None, 0, off, T0 + dt.timedelta(minutes=off)))
    out.append((999, None, None, None, None, "<<garbled>>", 0, 30, T0))
    out.append(out[3])  # landing replay of offset 3
    return out


def land(spark, data, files=3):
    folder = work_dir(spark, "test-landing")
    df = spark.createDataFrame(data, COMMENT_LOG)
    df.repartitionByRange(files, "log_offset").write.parquet(folder)
    return folder, df


def test_stream_dedupe_equals_batch(spark):
    folder, df = land(spark, log_rows())
    assert rows(jobs.stream_dedupe_comments(spark, folder)) == rows(records.comment_dedupe(df))


def test_keyword_service_and_counts_equal_batch(spark, sf01):
    folder, df = land(spark, log_rows())
    stops = spark.read.parquet(f"{sf01}/stop_words.parquet")
    served = jobs.keyword_enrich_stream(spark, folder, sf01)
    batch_kw = K.extract_keywords(records.comment_dedupe(df), stops)
    want = rows(records.comment_projection(df).join(batch_kw, "id").select("log_partition", "log_offset", "id", "keywords"))
    assert rows(served.select("log_partition", "log_offset", "id", "keywords")) == want
    counts = jobs.stream_keyword_counts(spark, folder, sf01)
    want_counts = rows(K.keyword_counts(K.explode_keywords(batch_kw)).select("keyword", "qty", "first_id"))
    assert rows(counts) == want_counts


def test_resume_neither_loses_nor_repeats(spark, sf01):
    folder, df = land(spark, log_rows(), files=4)
    out = jobs.stream_resume(spark, folder, sf01)
    positions = [(r.log_partition, r.log_offset) for r in out.collect()]
    assert len(positions) == len(set(positions))
    assert len(positions) == records.comment_projection(df).count()


def land_in_order(spark, parts):
    """Append each list of rows as its own file, one after another."""
    import time

    folder = work_dir(spark, "test-landing-ordered")
    for rows_ in parts:
        spark.createDataFrame(rows_, COMMENT_LOG).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1)
    return folder


def test_live_counts_move_an_id_when_an_earlier_copy_arrives_later(spark, sf01):
    from chorus.operators import sentiment as S

    def rec(cid, body, off):
        return (cid, "news", body, "0", "1", None, 0, off, T0)

    # Made-up records: id 1's later-position copy arrives first with another body.
    late_first = [rec(1, "This is terrible.", 15), rec(2, "I love this.", 16)]
    early_second = [rec(1, "I love this.", 3), rec(3, "Nothing here.", 4)]
    folder = land_in_order(spark, [late_first, early_second])
    got = rows(jobs.stream_sentiment_report(spark, folder, sf01))
    everything = spark.createDataFrame(late_first + early_second, COMMENT_LOG)
    lexicon = spark.read.parquet(f"{sf01}/sentiment_lexicon.parquet")
    want = rows(
        S.sentiment_classify(records.comment_dedupe(everything), lexicon)
        .groupBy("sentiment")
        .count()
        .withColumnRenamed("count", "qty")
    )
    assert got == want == [("neutral", 1), ("positive", 2)]


def test_dedupe_across_log_partitions(spark):
    # Made-up records in two log partitions: id 7's copy in partition 0 lands last.
    def rec(cid, body, part, off):
        return (cid, "news", body, "0", "1", None, part, off, T0)

    first = [rec(7, "later copy", 1, 0), rec(8, "only", 1, 1)]
    second = [rec(7, "earlier copy", 0, 50), rec(9, "other", 0, 51)]
    folder = land_in_order(spark, [first, second])
    got = {r.id: (r.body, r.log_partition, r.log_offset) for r in jobs.stream_dedupe_comments(spark, folder).collect()}
    assert got == {7: ("earlier copy", 0, 50), 8: ("only", 1, 1), 9: ("other", 0, 51)}


def test_replayed_batch_reaches_subscribers_once(spark):
    table = BatchTable(work_dir(spark, "test-batches"))
    table.write(spark.range(5), 0)

    def follow():
        query = table.read_stream(spark, "id long").writeStream.format("parquet").option("path", f"{table.path}-copy")
        run_available(query.option("checkpointLocation", f"{table.path}-state").trigger(availableNow=True).start())
        return spark.read.parquet(f"{table.path}-copy").count()

    assert follow() == 5
    table.write(spark.range(5), 0)
    assert follow() == 5 and table.read(spark).count() == 5


@pytest.mark.parametrize("name", ["publish", "service", "dedupe", "sentiment_report", "keyword_counts"])
def test_restarted_job_goes_on_where_it_stopped(spark, sf01, name):
    job = {
        "publish": lambda comments, folder: jobs.comment_stream_publish(spark, comments, folder=folder),
        "service": lambda comments, folder: jobs.sentiment_enrich_stream(spark, comments, sf01, folder=folder),
        "dedupe": lambda comments, folder: jobs.stream_dedupe_comments(spark, comments, folder=folder),
        "sentiment_report": lambda comments, folder: jobs.stream_sentiment_report(spark, comments, sf01, folder=folder),
        "keyword_counts": lambda comments, folder: jobs.stream_keyword_counts(spark, comments, sf01, folder=folder),
    }[name]
    landed, folder, data = work_dir(spark, "test-landing"), work_dir(spark, "test-job"), log_rows()
    for part in (data[:14], data[14:]):
        spark.createDataFrame(part, COMMENT_LOG).coalesce(1).write.mode("append").parquet(landed)
        got = rows(job(landed, folder))
    assert got == rows(job(landed, None))


def test_labels_join_comments_in_any_order_and_after_a_stop(spark):
    # Made-up comments and labels: either side comes first, both are repeated, and copies differ.
    def comment(cid, body, off):
        return (cid, "news", body, "0", "1", None, 0, off, T0)

    def label(key, sentiment, off):
        return (key, sentiment, 0, off, T0 + dt.timedelta(microseconds=off))

    parts = [
        ([comment(1, "later copy", 10), comment(2, None, 11), comment(3, "no label", 12)], [label("4", "mixed", 5), label("x", "mixed", 6)]),
        ([comment(4, "after its label", 20), comment(2, None, 11)], [label("1", "negative", 8), label("2", "positive", 9)]),
        ([comment(1, "earliest copy", 2)], [label("2", "neutral", 12), label("4", "positive", 1)]),
    ]
    comments, labels, folder = (work_dir(spark, f"test-pairs-{name}") for name in ("comments", "labels", "job"))
    for said, judged in parts:
        spark.createDataFrame(said, COMMENT_LOG).coalesce(1).write.mode("append").parquet(comments)
        spark.createDataFrame(judged, "msg_key string, sentiment string, log_partition int, log_offset long, produced_at timestamp").coalesce(1).write.mode("append").parquet(labels)
        got = rows(jobs.stream_comment_label_join(spark, comments, labels, folder=folder))
        counted = rows(jobs.stream_sentiment_label_counts(spark, labels, folder=f"{folder}-counts"))
    at = lambda off: T0 + dt.timedelta(microseconds=off)
    assert got == [(1, "news", "earliest copy", "negative", at(8)), (2, "news", None, "neutral", at(12)), (4, "news", "after its label", "mixed", at(5))]
    assert got == rows(jobs.stream_comment_label_join(spark, comments, labels))
    assert dict(counted) == {"negative": 1, "neutral": 1, "mixed": 1}
