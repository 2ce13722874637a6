import datetime as dt
import re

from pyspark.sql import functions as F

from chorus.operators import keywords as K
from chorus.plans import keyword_jobs
from tests.conftest import data_dir, rows

STOPS = ["is", "for", "and", "the", "of", "i", "t", "don't"]


def frame(spark, bodies):
    return spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id long, body string")


def stops(spark, words=STOPS):
    return spark.createDataFrame([(w,) for w in words], "word string")


def ranked(spark, bodies, words=STOPS):
    df = K.rake_ranked(frame(spark, bodies), stops(spark, words))
    return {
        (r.id, r.phrase): (round(r.score, 9), r.rank, r.first_pos) for r in df.collect()
    }


def test_worked_examples(spark):
    got = ranked(
        spark,
        [
            "Spark streaming is great for big data pipelines.",
            "alpha beta gamma delta epsilon zeta eta",
            "cat food and cat",
            "cat food. cat food. cat",
            "dog dog",
            "red apple, green pear, blue plum",
        ],
    )
    assert got[(0, "big data pipelines")][:2] == (9.0, 1)
    assert got[(0, "spark streaming")][:2] == (4.0, 2)
    assert got[(0, "great")][:2] == (1.0, 3)
    assert got[(1, "gamma delta epsilon zeta eta")][:2] == (25.0, 1)
    assert got[(2, "cat food")][:2] == (3.5, 1) and got[(2, "cat")][:2] == (1.5, 2)
    assert got[(3, "cat food")] == (round(11 / 3, 9), 1, 0)
    assert got[(3, "cat")] == (round(5 / 3, 9), 2, 2)
    assert got[(4, "dog dog")][:2] == (4.0, 1)
    assert [got[(5, p)][1] for p in ["blue plum", "green pear", "red apple"]] == [1, 2, 3]


def test_keywords_per_comment_edges(spark):
    bodies = [
        "I don't care",
        "price 100 dollars",
        "north\\south pole",
        "dog-park [deleted] café r2d2",
        "the of and",
        "",
        None,
        "...",
        "Kettle brewing is great for big tea parties.",
        "a\r\nb",  # carriage return is not a delimiter: 'a' then 'b' tokens
    ]
    kw = K.extract_keywords(frame(spark, bodies), stops(spark))
    got = {r.id: r.keywords for r in kw.collect()}
    assert got[0] == ["care", "don"]
    assert got[1] == ["dollars", "price"]
    assert got[2] == ["south pole", "north"]
    assert got[3] == [] and got[4] == [] and got[5] == [] and got[6] == [] and got[7] == []
    assert got[8] == ["big tea parties", "kettle brewing"]
    assert len(got) == len(bodies)


def test_sentence_split_rules(spark):
    df = K.sentence_split(frame(spark, ["", "...", "a.b..", ".a", "x\ry-z[w]"]))
    got = rows(df)
    assert (0, 0, "") in got
    assert not [r for r in got if r[0] == 1]
    assert [r for r in got if r[0] == 2] == [(2, 0, "a"), (2, 1, "b")]
    assert [r for r in got if r[0] == 3] == [(3, 0, ""), (3, 1, "a")]
    assert [r for r in got if r[0] == 4] == [(4, 0, "x\ry-z[w]")]


def test_tokenize_rules(spark):
    s = spark.createDataFrame(
        [(1, 0, "\x01 Hello\x0bWORLD\x0c  İx "), (2, 0, "   ")],
        "id long, sentence_pos int, sentence string",
    )
    got = rows(K.tokenize_lowercase(s))
    assert got[:3] == [(1, 0, 0, "hello"), (1, 0, 1, "world"), (1, 0, 2, "i̇x")]
    assert (2, 0, 0, "") in got


def test_top_keywords_tie_goes_to_first_seen(spark):
    exploded = spark.createDataFrame(
        [(1, 0, "pear"), (1, 1, "apple"), (2, 0, "apple"), (2, 1, "pear"), (3, 0, "plum")],
        "id long, pos int, keyword string",
    )
    got = [(r.rank, r.keyword, r.qty) for r in K.top_keywords(K.keyword_counts(exploded)).collect()]
    assert got == [(1, "pear", 2), (2, "apple", 2), (3, "plum", 1)]


# A brute-force RAKE written straight from the rules, one comment at a time.
_DELIMS = re.compile("[\n\t\\\\.!?,;:\"()'’–]")
_LOW = "".join(chr(i) for i in range(33))


def rake_reference(body, stop):
    body = body or ""
    pieces = _DELIMS.split(body)
    while pieces and pieces[-1] == "" and body != "":
        pieces.pop()
    phrases = []
    for sentence in pieces:
        tokens = [t.lower() for t in re.split(r"[ \t\n\x0b\f\r]+", sentence.strip(_LOW))]
        run = []
        for t in tokens + [None]:
            if t is not None and re.fullmatch("[a-z]+", t) and t not in stop:
                run.append(t)
            else:
                if run:
                    phrases.append(run[-5:])
                run = []
    freq, degree = {}, {}
    for p in phrases:
        for w in p:
            freq[w] = freq.get(w, 0) + 1
            degree[w] = degree.get(w, 0) + len(p)
    first, score = {}, {}
    for i, p in enumerate(phrases):
        text = " ".join(p)
        first.setdefault(text, i)
        score[text] = sum(degree[w] / freq[w] for w in p)
    order = sorted(first, key=lambda t: (-round(score[t], 9), -first[t]))
    return order[:2]


def test_keywords_match_brute_force_on_table(spark, sf01):
    import os

    for folder in (sf01, os.path.join(os.path.dirname(sf01), "odd")):
        comments = keyword_jobs.inputs.valid_comments(spark, folder)
        stop = {r.word for r in spark.read.parquet(f"{folder}/stop_words.parquet").collect()}
        got = {r.id: r.keywords for r in keyword_jobs.comment_keywords(spark, folder, comments).collect()}
        bodies = {r.id: r.body for r in comments.select("id", "body").collect()}
        assert got.keys() == bodies.keys()
        bad = [i for i, b in bodies.items() if rake_reference(b, stop) != got[i]]
        assert not bad, (folder, bad[:5])


def test_keyword_counts_laws(spark, sf01):
    exploded = keyword_jobs.explode_keywords(spark, sf01)
    counts = keyword_jobs.keyword_counts(spark, sf01)
    assert counts.agg(F.sum("qty")).first()[0] == exploded.count()
    top = keyword_jobs.top_keywords(spark, sf01).collect()
    assert [r.rank for r in top] == list(range(1, 11))
    assert [r.qty for r in top] == sorted([r.qty for r in top], reverse=True)


def test_group_top_k_matches_brute_force(spark, sf01):
    from chorus.functions.text import community

    comments = keyword_jobs.inputs.valid_comments(spark, sf01)
    exploded = keyword_jobs.explode_keywords(spark, sf01).join(
        comments.select("id", community(F.col("subreddit")).alias("community")), "id"
    )
    got = {
        (r.community, r.rank): (r.keyword, r.qty)
        for r in K.top_keywords_by_group(exploded, "community", 5).collect()
    }
    groups = {}
    for r in exploded.collect():
        g = groups.setdefault(r.community, {})
        qty, first = g.get(r.keyword, (0, None))
        g[r.keyword] = (qty + 1, min(first, (r.id, r.pos)) if first else (r.id, r.pos))
    want = {}
    for c, kws in groups.items():
        order = sorted(kws.items(), key=lambda kv: (-kv[1][0], kv[1][1], kv[0]))[:5]
        for i, (kw, (qty, _)) in enumerate(order, 1):
            want[(c, i)] = (kw, qty)
    assert got == want


def test_limited_report_matches_full_numbering(spark, sf01):
    from chorus.plans import record_jobs

    n = 9459
    seq = record_jobs.sequence_rekey(spark, sf01)
    kw = keyword_jobs.comment_keywords(spark, sf01)
    updates = sorted(
        (r.seq, r.pos, r.keyword)
        for r in seq.join(kw, "id").select("seq", F.posexplode("keywords").alias("pos", "keyword")).collect()
    )[:n]
    qty, first = {}, {}
    for i, (_, _, k) in enumerate(updates):
        qty[k] = qty.get(k, 0) + 1
        first.setdefault(k, i)
    want = [(k, qty[k]) for k in sorted(qty, key=lambda k: (-qty[k], first[k]))[:10]]
    got = [(r.keyword, r.qty) for r in keyword_jobs.keyword_report_limited(spark, sf01).orderBy("rank").collect()]
    assert got == want


def test_limited_report_looks_further_when_early_comments_have_no_keywords(spark, tmp_path):
    # Comments made up for this test: the first eight hold no word.
    log = spark.sql(
        "select id, if(id < 8, '123', 'green apple') as body, 0 as log_partition, id as log_offset, "
        "timestamp'2024-01-01' as produced_at, 'x' as subreddit, '0' as controversiality, '1' as score, "
        "cast(null as string) as corrupt_record from range(12)"
    )
    log.write.parquet(f"{tmp_path}/comment_log.parquet")
    spark.read.parquet(f"{data_dir('sf0.001')}/stop_words.parquet").write.parquet(f"{tmp_path}/stop_words.parquet")
    got = keyword_jobs.keyword_report_limited(spark, str(tmp_path), n=3).collect()
    assert [(r.rank, r.keyword, r.qty) for r in got] == [(1, "green apple", 3)]


def test_daily_counts_sum_to_all_counts(spark):
    data = data_dir("sf0.001")
    total, by_day = {}, {}
    for r in keyword_jobs.keyword_trend_by_day(spark, data).collect():
        total[r.keyword] = total.get(r.keyword, 0) + r.qty
        by_day[r.day, r.keyword] = r
    assert total == {r.keyword: r.qty for r in keyword_jobs.keyword_counts(spark, data).collect()}
    for (day, keyword), r in by_day.items():
        before = by_day.get((day - dt.timedelta(days=1), keyword))
        assert r.change == r.qty - (before.qty if before else 0)
