import datetime as dt
import math
import random
from collections import Counter, defaultdict

from chorus.operators import records
from chorus.operators.digest import community_digest
from chorus.operators.mood import mood_alerts
from chorus.operators.sentiment import sentiment_classify
from chorus.schemas import COMMENT_LOG
from chorus.session import work_dir
from chorus.streaming import jobs

START = dt.date(2030, 4, 1)


def test_digest_equals_choice_one_by_one(spark):
    rng = random.Random(4)
    words = ["all", "É", "é", *map(str, range(12))]
    held = [(f"c{rng.randrange(6)}", i, rng.sample(words, rng.choice([0, 1, 2, 2]))) for i in range(400)]
    held += [(None, 900, ["all"]), ("silent", 901, []), ("alone", 902, ["own"])]
    want = []
    for name in {c for c, _, _ in held if c}:
        comments = {i: set(k) for c, i, k in held if c == name and k}
        unseen = set(comments)
        for rank in range(1, 6):
            gains = {i: {j for j in unseen if comments[j] & k} for i, k in comments.items()}
            best = min(gains, key=lambda i: (-len(gains[i]), i), default=None)
            if best is None or not gains[best]:
                break
            want.append((name, rank, best, len(gains[best])))
            unseen -= gains[best]
    got = community_digest(spark.createDataFrame(held, "community string, id long, keywords array<string>"))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want) and ("alone", 1, 902, 1) in want


def expected_alerts(daily):
    """``daily`` maps (community, day) to its comments and how many are negative."""
    want = {}
    for (name, day), (n, bad) in daily.items():
        week = [daily.get((name, day - dt.timedelta(d)), (0, 0)) for d in range(1, 8)]
        past, past_bad = sum(x[0] for x in week), sum(x[1] for x in week)
        p = (bad + past_bad) / (n + past)
        rise = None
        if n >= 20 and past >= 20 and 0 < bad + past_bad < n + past:
            rise = round((bad / n - past_bad / past) / math.sqrt(p * (1 - p) * (1 / n + 1 / past)), 9)
        want[name, day] = (n, bad, past, past_bad, rise, rise is not None and rise > 3)
    return want


def found(alerts):
    rows = [tuple(r) for r in alerts.collect()]
    assert len({r[:2] for r in rows}) == len(rows)
    return {r[:2]: (*r[2:6], None if r[6] is None else round(r[6], 9), r[7]) for r in rows}


def test_alerts_compare_a_day_with_the_week_before(spark):
    rng = random.Random(5)
    daily = {(c, START + dt.timedelta(d)): (n := rng.choice([3, 20, 60]), rng.choice([0, n, rng.randrange(n)])) for c in "abc" for d in range(25) if rng.random() < 0.7}
    rows = [(*key, *counts) for key, counts in daily.items()]
    want = expected_alerts(daily)
    assert found(mood_alerts(spark.createDataFrame(rows, "community string, day date, comments long, negative long"))) == want
    assert {x[5] for x in want.values()} == {True, False}


def test_late_comments_raise_and_withdraw_alerts(spark):
    """Made-up comments: a calm week, a negative day, then late ones that change both."""
    folder, data, state = (work_dir(spark, f"test-mood-{name}") for name in ("log", "data", "state"))
    spark.createDataFrame([("bad", -1), ("good", 1)], "word string, polarity int").write.parquet(f"{data}/sentiment_lexicon.parquet")
    noon = dt.datetime(2030, 4, 1, 12)
    log = []

    def add(name, day, n, body, cid=None, place=None):
        for _ in range(n):
            log.append((len(log) if cid is None else cid, name, body, "0", "1", None, 0, len(log) if place is None else place, noon + dt.timedelta(days=day)))

    def land(first):
        spark.createDataFrame(log[first:], COMMENT_LOG).coalesce(1).write.mode("append").parquet(folder)
        comments = records.comment_dedupe(spark.createDataFrame(log, COMMENT_LOG))
        classes = {r.id: r.sentiment for r in sentiment_classify(comments, spark.read.parquet(f"{data}/sentiment_lexicon.parquet")).collect()}
        daily = defaultdict(lambda: (0, 0))
        for r in comments.where("trim(subreddit) != ''").collect():
            key = r.subreddit.strip().lower().removeprefix("r/"), r.produced_at.date()
            daily[key] = daily[key][0] + 1, daily[key][1] + (classes[r.id] == "negative")
        alerts = found(jobs.stream_mood_alerts(spark, folder, data, state))
        assert alerts == expected_alerts(daily)
        return Counter(name for (name, _), a in alerts.items() if a[5])

    add("r/News ", 0, 30, "fine")
    add("news", 3, 30, "this is bad")
    add("two words", 0, 30, "fine")
    add("two words", 3, 25, "good")
    add(" ", 3, 5, "bad")
    add(None, 3, 5, "bad")
    add("moved", 5, 1, "bad", cid=9999)
    assert land(0) == {"news": 1}
    first = len(log)
    add("news", 1, 300, "bad")  # late: the week before was negative too
    add("two words", 3, 40, "bad")
    add("news", 9, 3, "bad", cid=0)  # a copy of an earlier comment
    add("moved", 6, 1, "bad", cid=9999, place=-1)  # an earlier copy leaves the other day without comments
    assert land(first) == {"news": 1, "two words": 1}
