"""Live jobs keep the state of neighbouring comment ids together."""

import datetime
import json

import pytest

from chorus.schemas import COMMENT_LOG, SENTIMENT_OUT
from chorus.session import work_dir
from chorus.streaming import io, jobs, live_counts
from chorus.streaming.by_id import SPAN

IDS = 3 * SPAN
AT = datetime.datetime(2030, 4, 1)

JOBS = {
    "dedupe": lambda spark, comments, labels, data: jobs.stream_dedupe_comments(spark, comments),
    "keyword counts": lambda spark, comments, labels, data: jobs.stream_keyword_counts(spark, comments, data),
    "language report": lambda spark, comments, labels, data: jobs.stream_language_report(spark, comments, data),
    "mood alerts": lambda spark, comments, labels, data: jobs.stream_mood_alerts(spark, comments, data),
    "label counts": lambda spark, comments, labels, data: jobs.stream_sentiment_label_counts(spark, labels),
    "sentiment report": lambda spark, comments, labels, data: jobs.stream_sentiment_report(spark, comments, data),
    "top keywords": lambda spark, comments, labels, data: jobs.stream_top_keywords_report(spark, comments, data),
    "label join": lambda spark, comments, labels, data: jobs.stream_comment_label_join(spark, comments, labels),
}


@pytest.fixture(scope="module")
def streams(spark):
    """Made-up comments and labels, each sent twice."""
    comments, labels = work_dir(spark, "test-comments"), work_dir(spark, "test-labels")
    said = [(i, "news", "good red apples", "0", "1", None, 0, i + n * IDS, AT) for n in range(2) for i in range(IDS)]
    judged = [(str(i), "positive", 0, i + n * IDS, AT) for n in range(2) for i in range(IDS)]
    spark.createDataFrame(said, COMMENT_LOG).coalesce(2).write.parquet(comments)
    spark.createDataFrame(judged, SENTIMENT_OUT).coalesce(2).write.parquet(labels)
    return comments, labels


@pytest.mark.parametrize("name", JOBS)
def test_neighbouring_ids_share_an_entry(spark, sf01, streams, monkeypatch, name):
    entries, run = [], io.run_available

    def watched(query):
        run(query)
        for progress in query.recentProgress:
            entries.extend(s.numRowsTotal for s in progress.stateOperators if s.operatorName == "applyInPandasWithState")
        return query

    monkeypatch.setattr(io, "run_available", watched)
    monkeypatch.setattr(jobs, "run_available", watched)
    found = JOBS[name](spark, *streams, sf01).collect()
    assert max(entries) == IDS // SPAN <= IDS / 2000  # calls of Python, which cost more than the records
    assert len(found) == IDS if "id" in found[0] else {row["qty"] for row in found if "qty" in row} <= {IDS}


def test_equal_values_are_read_once(monkeypatch):
    read, loads = [], json.loads
    monkeypatch.setattr(live_counts.json, "loads", lambda text: read.append(text) or loads(text))
    follow = live_counts._moves(latest=True)
    for offset in range(100):
        first, added = follow([(0, offset, '["neutral"]')], None)
        assert added == [("neutral", 0, 1)]
        assert follow([(0, offset + 1, '["mixed"]')], first)[1] == [("neutral", 0, -1), ("mixed", 0, 1)]
    assert len(read) == 3
