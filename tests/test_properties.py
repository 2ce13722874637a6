import random

from pyspark.sql import functions as F

from chorus.operators import changelog as C
from chorus.operators import keywords as K
from tests.test_keywords import rake_reference

STOP = ["the", "of", "and", "is", "a", "to", "in", "it's", "don't", "t", "s"]
PIECES = (
    ["kettle", "brewing", "tea", "party", "big", "data", "Spark", "STREAM", "alpha"]
    + STOP
    + ["r2d2", "café", "dog-park", "[deleted]", "100", "İstanbul", "naïve", "x"]
)
SEPS = [" ", "  ", "\t", "\n", "\r\n", ". ", ", ", "! ", "? ", "; ", ": ", "\\", '"', "(", ")",
        "'", "’", "–", "-", "\x0b", "\x0c", "\x01"]


def random_bodies(n, seed=7):
    """Made-up bodies mixing words, stop words, junk tokens and every delimiter."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        k = rng.randint(0, 30)
        parts = []
        for _ in range(k):
            parts.append(rng.choice(PIECES))
            parts.append(rng.choice(SEPS))
        out.append("".join(parts))
    return out + ["", None, "....", "a b c d e f g h i j k", "one two three four five six seven"]


def test_random_bodies_match_brute_force(spark):
    bodies = random_bodies(400)
    comments = spark.createDataFrame(list(enumerate(bodies)), "id long, body string")
    stops = spark.createDataFrame([(w,) for w in STOP], "word string")
    got = {r.id: r.keywords for r in K.extract_keywords(comments, stops).collect()}
    for i, b in enumerate(bodies):
        assert got[i] == rake_reference(b, set(STOP)), (i, b)


def test_phrase_and_word_score_bounds(spark):
    comments = spark.createDataFrame(list(enumerate(random_bodies(200, seed=3))), "id long, body string")
    stops = spark.createDataFrame([(w,) for w in STOP], "word string")
    tokens = K.tokenize_lowercase(K.sentence_split(comments))
    phrases = K.candidate_phrases(K.content_tokens(tokens, stops))
    assert phrases.where((F.col("n_words") < 1) | (F.col("n_words") > 5)).count() == 0
    scores = K.word_scores(phrases)
    assert scores.where((F.col("score") < 1) | (F.col("score") > 5)).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    comments = spark.createDataFrame(list(enumerate(random_bodies(300, seed=11))), "id long, body string")
    stops = spark.createDataFrame([(w,) for w in STOP], "word string")
    base = sorted(map(tuple, K.keyword_counts(K.explode_keywords(K.extract_keywords(comments, stops))).collect()))
    for n in (1, 5):
        again = K.keyword_counts(
            K.explode_keywords(K.extract_keywords(comments.repartition(n), stops))
        )
        assert sorted(map(tuple, again.collect())) == base


def test_snapshot_of_changelog_equals_plain_count(spark):
    rng = random.Random(5)
    keys = [rng.choice("abcd") for _ in range(500)]
    recs = spark.createDataFrame(list(enumerate(keys)), "seq long, key string")
    snap = {r.key: r.qty for r in C.latest_value_per_key(C.count_changelog(recs, "key", bucket=64)).collect()}
    assert snap == {k: keys.count(k) for k in set(keys)}
