from chorus.operators import changelog as C
from chorus.plans import changelog_jobs, label_jobs, language_jobs, record_jobs, sentiment_jobs
from tests.conftest import rows


def test_record_jobs_match_sql(spark, sf01, duck):
    cases = [
        (record_jobs.comment_projection, record_jobs.COMMENT_PROJECTION_SQL),
        (record_jobs.valid_record_filter, record_jobs.VALID_RECORD_FILTER_SQL),
        (record_jobs.comment_dedupe, record_jobs.COMMENT_DEDUPE_SQL),
        (record_jobs.sequence_rekey, record_jobs.SEQUENCE_REKEY_SQL),
        (sentiment_jobs.sentiment_label_latest, sentiment_jobs.SENTIMENT_LABEL_LATEST_SQL),
        (sentiment_jobs.sentiment_report, sentiment_jobs.SENTIMENT_REPORT_SQL),
        (changelog_jobs.count_changelog, changelog_jobs.COUNT_CHANGELOG_SQL),
        (changelog_jobs.latest_value_per_key, changelog_jobs.LATEST_VALUE_PER_KEY_SQL),
        (label_jobs.unlabelled_comments, label_jobs.UNLABELLED_COMMENTS_SQL),
        (language_jobs.language_name_lookup, language_jobs.LANGUAGE_NAME_LOOKUP_SQL),
    ]
    for job, sql in cases:
        got = rows(job(spark, sf01))
        want = sorted((tuple(r) for r in duck(sf01, sql)), key=repr)
        assert got == want, job.__name__


def test_changelog_example(spark):
    recs = spark.createDataFrame(
        list(enumerate(["a", "b", "a", "a", "b"])), "seq long, sentiment string"
    )
    log = C.count_changelog(recs, "sentiment", bucket=2)
    assert rows(log, ["seq", "key", "qty"]) == [
        (0, "a", 1), (1, "b", 1), (2, "a", 2), (3, "a", 3), (4, "b", 2)
    ]
    snap = C.latest_value_per_key(C.changelog_limit(log, 3))
    assert rows(snap) == [("a", 2), ("b", 1)]


def test_sequence_is_gap_free_across_buckets(spark):
    from chorus.operators import records

    df = spark.createDataFrame(
        [(p, o, o) for p in (0, 1) for o in range(0, 50, 3)], "log_partition int, log_offset long, id long"
    )
    seq = records.sequence_rekey(df, bucket=4).orderBy("log_partition", "log_offset").collect()
    assert [r.seq for r in seq] == list(range(len(seq)))


def test_first_updates_need_no_full_numbering(spark, sf01):
    few = changelog_jobs.changelog_limit(spark, sf01, 70)
    every = changelog_jobs.count_changelog(spark, sf01)
    assert few.dtypes == every.dtypes
    assert rows(few) == rows(every.where("seq < 70"))
