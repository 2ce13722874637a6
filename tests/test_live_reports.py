import os
import threading
import time
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from chorus.operators import keywords as K
from chorus.operators import language as L
from chorus.operators import sentiment as SE
from chorus.session import work_dir
from chorus.streaming import jobs
from chorus.streaming import live_counts as LC
from chorus.streaming.io import BatchTable
from tests.conftest import rows

HEADER = "subreddit,body,controversiality,score\n"
# Made-up comments, in files by time of arrival.
FILES = [
    ("b.csv", HEADER + 'news,"I love red apples.\nGreen pears, too.",0,1\n\nnews,This is terrible,0,1\nbroken,1\n'),
    ("a.csv", HEADER + "news,Red apples. Blue plums,0,2\n,,,\n"),
    ("c.csv", HEADER + "news,12345,0,2\nnews,Red apples and green pears,1,2"),
]


def arrive(folder, at, files):
    os.makedirs(folder, exist_ok=True)
    for i, (name, text) in enumerate(files):
        with open(os.path.join(folder, f".{name}"), "w") as file:
            file.write(text)
        os.utime(os.path.join(folder, f".{name}"), (at + i, at + i))
        os.rename(os.path.join(folder, f".{name}"), os.path.join(folder, name))


def test_csv_files_land_as_one_stream(spark):
    source, folder = urlparse(work_dir(spark, "test-csv")).path, work_dir(spark, "test-land")
    arrive(source, 1_000_000, FILES[:2])
    first = rows(jobs.csv_ingest_to_stream(spark, source, folder))
    arrive(source, 2_000_000, FILES[2:])
    landed = jobs.csv_ingest_to_stream(spark, source, folder)
    assert rows(landed) == rows(jobs.csv_ingest_to_stream(spark, source, folder))
    assert set(first) <= set(rows(landed))
    got = landed.orderBy("log_offset").collect()
    assert [r.id for r in got] == [3, 5, 8, 9, 11, 12] and [r.log_offset for r in got] == list(range(6))
    assert got[3].body == "" and got[0].body == "I love red apples.\nGreen pears, too."
    rejected = BatchTable(f"{folder}/quarantine").read(spark).collect()
    assert [(r.file_name, r.line) for r in rejected] == [("b.csv", 6)]


def expected(spark, landed, data):
    table = lambda name: spark.read.parquet(f"{data}/{name}.parquet")
    languages = L.language_enrich(landed, L.language_profile_fit(L.clean_samples(table("lang_samples"))), table("lang_names")).select("lang")
    classes = SE.sentiment_classify(landed, table("sentiment_lexicon")).select("sentiment")
    top = K.top_keywords(K.keyword_counts(K.explode_keywords(K.extract_keywords(landed, table("stop_words")))))
    found = [("keyword", r.keyword, r.qty) for r in top.collect()]
    for name, df in (("language", languages), ("sentiment", classes)):
        found += [(name, r[0], r["count"]) for r in df.groupBy(df.columns[0]).count().collect()]
    return sorted(found)


def test_reports_from_csv_after_a_restart(spark, sf01):
    source, folder = urlparse(work_dir(spark, "test-csv")).path, work_dir(spark, "test-reports")
    arrive(source, 1_000_000, FILES[:2])
    jobs.live_reports_from_csv(spark, source, sf01, folder)
    arrive(source, 2_000_000, FILES[2:])
    got = rows(jobs.live_reports_from_csv(spark, source, sf01, folder))
    landed = jobs.CsvLanding(folder).read(spark)
    assert got == expected(spark, landed, sf01) and ("keyword", "red apples", 2) in got


def test_live_queries_follow_each_other(spark, sf01):
    source, folder = urlparse(work_dir(spark, "test-csv")).path, work_dir(spark, "test-live")
    arrive(source, 1_000_000, FILES)
    trigger = {"processingTime": "1 second"}
    landing = jobs.CsvLanding(folder)
    steps, totals, _ = jobs.live_counts(spark, landing.comments.path, sf01, "sentiment", f"{folder}/sentiment", trigger)
    runs = threading.Thread(target=jobs.run_chain, args=([lambda: landing.start(spark, source, trigger), *steps], trigger))
    runs.start()
    try:
        until = time.time() + 240
        counted = lambda: totals.changed.newest(spark) is not None and sum(r.qty for r in totals.read(spark).collect()) == 6
        while not counted():
            assert time.time() < until and runs.is_alive()
            time.sleep(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        runs.join()


def follow(spark, steps, spare, monkeypatch):
    """Feed (id, offset, values) records in steps; return the totals and the list of the top three after each."""
    monkeypatch.setattr(LC.TopList, "SPARE", spare)
    folder = work_dir(spark, "test-moves")
    values, moves = BatchTable(f"{folder}/values"), BatchTable(f"{folder}/moves")
    totals, top = LC.Totals(f"{folder}/totals"), LC.TopList(f"{folder}/top", 3)
    for i, records in enumerate(steps):
        values.write(spark.createDataFrame([(a, 0, b, list(c)) for a, b, c in records], LC.VALUES), i)
        jobs.run_available(LC.start_moves(values.read_stream(spark, LC.VALUES), moves, f"{folder}/a"))
        jobs.run_available(LC.start_totals(spark, moves, totals, f"{folder}/b", top=top))
        yield {r.value: (r.qty, r.first.id, r.first.pos) for r in totals.read(spark).collect()}, [r.value for r in top.read(spark).orderBy("rank").collect()]


@pytest.mark.parametrize("spare", [3, 1_000])
def test_totals_and_top_values_follow_replaced_copies(spark, monkeypatch, spare):
    steps = [
        [(i, 100 + i, v) for i, v in enumerate(["ab", "ac", "ad", "b", "bc", "e", "f", ""])],
        [(9, 200, "e"), (0, 300, "zz"), (10, 201, "fe")],
        [(0, 5, "e"), (1, 6, ""), (2, 7, "d")],  # earlier copies that arrive late take back what counted
        [(3, 8, "x"), (4, 9, "x"), (11, 210, "d")],
    ]
    best = {}
    monkeypatch.setattr(LC.Totals, "FULL_EVERY", 2)
    for records, (totals, top) in zip(steps, follow(spark, steps, spare, monkeypatch)):
        for a, b, c in records:
            best[a] = min(best.get(a, (b, c)), (b, c))
        held = [(v, a, i) for a, (_, c) in best.items() for i, v in enumerate(c)]
        want = {v: (sum(x[0] == v for x in held), *min(x[1:] for x in held if x[0] == v)) for v, _, _ in held}
        assert totals == want
        assert top == sorted(want, key=lambda v: (-want[v][0], *want[v][1:], v))[:3]
