import math
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from chorus.operators import topics as T
from chorus.plans import community_jobs, keyword_jobs


def quality(words, topics):
    """Share of comments in the nearest topic, and their mean product with its centre and with that of all."""
    counts = defaultdict(Counter)
    for i, word in words:
        counts[i][word] += 1
    held = Counter(w for c in counts.values() for w in c)
    unit = lambda v: {w: x / length for w, x in v.items()} if (length := math.sqrt(sum(x * x for x in v.values()))) else {}
    vectors = {i: unit({w: n * math.log(len(counts) / held[w]) for w, n in c.items()}) for i, c in counts.items()}
    vectors = {i: v for i, v in vectors.items() if v}
    assert {i for i, t in topics.items() if t is not None} == set(vectors)
    sums = defaultdict(Counter)
    for i, v in vectors.items():
        for w, x in v.items():
            sums[topics[i]][w] += x
            sums["all"][w] += x
    centres = {t: unit(s) for t, s in sums.items()}
    product = lambda v, t: sum(x * centres[t].get(w, 0) for w, x in v.items())
    right = own = overall = 0
    for i, v in vectors.items():
        mine = product(v, topics[i])
        right += mine >= max(product(v, t) for t in centres if t != "all") - 1e-9
        own, overall = own + mine, overall + product(v, "all")
    return right / len(vectors), own / overall


def test_topics_of_all_comments_fit(spark, sf01):
    flagged = keyword_jobs.content_word_flag(spark, sf01).where("is_content")
    words = [tuple(r) for r in flagged.select("id", "token").collect()]
    found = community_jobs.comment_topics(spark, sf01)
    rows = [tuple(r) for r in found.collect()]
    topics = dict(rows)
    assert len(topics) == len(rows) and {t for t in topics.values() if t is not None} <= set(range(20))
    nearest, closer = quality(words, topics)
    assert nearest >= 0.98 and closer >= 1.5
    assert sorted(rows) == sorted(tuple(r) for r in community_jobs.comment_topics(spark, sf01).collect())


def test_topics_follow_the_words(spark):
    rng = random.Random(3)
    # Made-up comments on three subjects. Word "all" is in each of them.
    words = [(i, w) for i in range(300) for w in ["all"] + [f"s{i % 3}w{rng.randrange(12)}" for _ in range(8)]] + [(900, "all")]
    comments = spark.createDataFrame([(i,) for i in [*range(300), 900, 901]], "id long")
    found, centres = T.comment_topics(comments, spark.createDataFrame(words, "id long, word string"), k=3)
    topics = dict(tuple(r) for r in found.collect())
    assert topics[900] is None and topics[901] is None
    assert [len({topics[i] for i in range(s, 300, 3)}) for s in range(3)] == [1, 1, 1] and len({topics[i] for i in range(3)}) == 3
    main = T.main_words(centres, 4).collect()
    assert len(main) == 12 and all(r.word.startswith(f"s{next(s for s in range(3) if topics[s] == r.topic)}w") for r in main)


def test_few_or_no_words(spark):
    comments = spark.createDataFrame([(1,), (2,)], "id long")
    for words in ([], [(1, "one")], [(1, "same"), (2, "same")], [(1, "one"), (2, "two")]):
        found, centres = T.comment_topics(comments, spark.createDataFrame(words, "id long, word string"))
        topics = dict(tuple(r) for r in found.collect())
        assert len(topics) == 2 and (topics[1] is not None) == (topics[2] is not None) == (len({w for _, w in words}) == 2)
        assert T.main_words(centres).count() == (2 if topics[1] is not None else 0)


def test_comments_with_words_that_the_first_centres_lack(spark, monkeypatch):
    monkeypatch.setattr(T, "START_COMMENTS", 5)
    words = [(i, w) for i in range(60) for w in (f"own{i}", f"also{i}")]
    comments = spark.createDataFrame([(i,) for i in range(60)], "id long")
    found, _ = T.comment_topics(comments, spark.createDataFrame(words, "id long, word string"), k=3)
    assert found.where("topic is null").count() == 0


def test_rare_words_count_like_common_ones(spark):
    rng = random.Random(5)
    # Made-up vectors and topics; low word numbers are the most common.
    rows = [(i, f"w{int(200 * rng.random() ** 3)}", rng.randrange(1, 1000)) for i in range(300) for _ in range(6)]
    vectors = spark.createDataFrame(rows, "id long, word string, weight long")
    topics = spark.createDataFrame([(i, i % 4) for i in range(300)], "id long, topic int")
    centres = T._centres(vectors, topics, 4)
    assert T._least_held(centres, 20) > 1 and centres.where(F.col("held") >= T._least_held(centres, 20)).count() <= 20
    nearest = lambda most: sorted(tuple(r) for r in T._nearest(vectors, centres, 4, most).collect())
    assert len(nearest(1000)) == 300 and nearest(20) == nearest(1000)


def test_centres_settle_on_some_comments_first(spark, monkeypatch):
    sizes, settle = [], T._settle
    monkeypatch.setattr(T, "_settle", lambda vectors, *rest: sizes.append(vectors.select("id").distinct().count()) or settle(vectors, *rest))
    monkeypatch.setattr(T, "SETTLING_COMMENTS", 50)
    words = [(i, f"s{i % 3}w{i * j % 7}") for i in range(400) for j in range(1, 6)]
    comments = spark.createDataFrame([(i,) for i in range(400)], "id long")
    T.comment_topics(comments, spark.createDataFrame(words, "id long, word string"), k=3)
    assert sizes[0] < 100 and sizes[1:] == [400]
