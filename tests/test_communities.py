import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from chorus.operators import communities as C
from chorus.operators.opinion_words import opinion_words
from chorus.session import work_dir
from chorus.sources import avro_store, label_text
from chorus.streaming import jobs


def test_related_communities_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(C, "PART", 7)
    rng = random.Random(8)
    held = [(f"c{rng.randrange(40)}", rng.choice(["all", "all", *map(str, range(30))])) for _ in range(900)] + [("alone", "own"), ("É", "all"), ("é", "all")]
    profiles = defaultdict(Counter)
    for community, keyword in held:
        profiles[community][keyword] += 1
    square = {c: sum(n * n for n in p.values()) for c, p in profiles.items()}
    want = []
    for a, p in profiles.items():
        dots = {b: sum(n * q[k] for k, n in p.items()) for b, q in profiles.items() if b != a}
        best = sorted((-Fraction(d * d, square[a] * square[b]), b.encode()) for b, d in dots.items() if d)[:5]
        want += [(a, i, b.decode(), math.sqrt(-x)) for i, (x, b) in enumerate(best, 1)]
    got = sorted(tuple(r) for r in C.related_communities(spark.createDataFrame(held, "community string, keyword string")).collect())
    want = sorted(want)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert all(abs(a[3] - b[3]) < 1e-12 for a, b in zip(got, want))


def test_fractions_keep_their_exact_order(spark):
    pairs = [(1, 3), (2, 6), (10**37, 3 * 10**18), (10**37 + 1, 3 * 10**18), (10**37, 3 * 10**18 + 1), (5, 1), (1, 10**18), (1, 10**18 - 1)]
    rows = spark.createDataFrame([(str(a), str(b)) for a, b in pairs], "a string, b string")
    keys = rows.select("a", "b", C.fraction(F.col("a").cast("decimal(38,0)"), F.col("b").cast("decimal(20,0)")).alias("key")).collect()
    for x in keys:
        for y in keys:
            p, q = Fraction(int(x.a), int(x.b)), Fraction(int(y.a), int(y.b))
            assert (x.key < y.key, x.key == y.key) == (p < q, p == q)


def test_opinion_words_equal_plain_counts(spark):
    rng = random.Random(9)
    words = ["good", "Good’s", "bad", "'bad'", "été", "don't", "the", "''", "a1b", "漢字"]
    comments = [(i, " ".join(rng.choice(words[:7] if i % 2 else words[2:]) for _ in range(6)) if i % 50 else None) for i in range(600)]
    labels = [(i, "positive" if i % 2 else ["negative", "neutral"][i % 3 == 0]) for i in range(500)]
    judged = dict(labels)
    count = {"positive": Counter(), "negative": Counter()}
    size = Counter(s for s in judged.values())
    for i, body in comments:
        if judged.get(i) in count:
            found = {w.strip("'") for w in re.findall(r"(?:[^\W\d_]|')+", (body or "").lower().replace("’", "'"))} - {""}
            count[judged[i]].update(found)
    want = {}
    for word in count["positive"] | count["negative"]:
        p, n = count["positive"][word], count["negative"][word]
        a, b, c, d = p + 0.5, n + 0.5, size["positive"] - p + 0.5, size["negative"] - n + 0.5
        strength = math.log(a * d / (b * c)) / math.sqrt(1 / a + 1 / b + 1 / c + 1 / d)
        if abs(strength) >= 4:
            want[word] = (1 if strength > 0 else -1, round(strength, 9), p, n, word == "good")
    lexicon = spark.createDataFrame([("GOOD", 1), ("good", 1)], "word string, polarity int")
    got = opinion_words(spark.createDataFrame(comments, "id long, body string"), spark.createDataFrame(labels, "id long, sentiment string"), lexicon)
    assert {r.word: (r.polarity, round(r.strength, 9), r.positive, r.negative, r.known) for r in got.collect()} == want and len(want) > 3


def test_stored_streams_go_on_with_files_added_later(spark):
    root = work_dir(spark, "test-stored")
    paths = [f"{root}/{name}" for name in ("comments", "keywords", "labels")]
    bodies = [None, "", " a\r\nb\t", '"q", \\x', "漢字 é"]
    comments = [(0, i, i, None if i % 2 else "r/x ", bodies[i % 5], "", "1") for i in range(10)]
    keywords = [(0, i, i, [["a b", "c"], []][i % 2]) for i in range(10)]
    labels = [(0, i, [f" {i}", "no key"][i == 7], "mixed") for i in range(10)]
    for part in (slice(0, 4), slice(4, 10)):
        avro_store.write_comments(spark.createDataFrame(comments[part], "log_partition int, log_offset long, id long, subreddit string, body string, controversiality string, score string"), paths[0], "append")
        avro_store.write_keywords(spark.createDataFrame(keywords[part], "log_partition int, log_offset long, id long, keywords array<string>"), paths[1], "append")
        label_text.write_labels(spark.createDataFrame(labels[part], "log_partition int, log_offset long, msg_key string, sentiment string"), paths[2], "append")
        got = jobs.follow_stored_streams(spark, *paths, f"{root}/followed").collect()
    want = [("comment", *c, None, None) for c in comments] + [("keywords", *k[:3], None, None, None, None, k[3], None) for k in keywords]
    want += [("label", a, b, b, None, None, None, None, None, s) for a, b, _, s in labels if b != 7]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
