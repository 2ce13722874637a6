import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from chorus.llm.language_spans import best_paths, fit_languages, with_languages

# Made-up words: each language puts its own syllables together.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru", "sen"], "bb": ["schu", "ber", "gen", "lich", "ka"], "cc": ["при", "вет", "мо", "ска"], "dd": ["при", "їж", "ськ", "ово"]}


def prose(lang, n, rng):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts_and_spans(spark):
    rng = random.Random(3)
    rows = [(i, prose(lang, rng.randrange(4, 60), rng).capitalize() + ".", lang, "x") for i, lang in enumerate(list(SYLLABLES) * 60)]
    rows += [(900, "lost", None, "x"), (901, None, "aa", "x"), (902, "42", "ee", "x")]
    schema = "doc_id long, text string, lang string, language string"
    docs = spark.createDataFrame(rows, schema)
    model = fit_languages(docs, learn_from=F.col("doc_id") % 4 != F.floor(F.col("doc_id") / 4) % 4)
    assert model.languages == list(SYLLABLES)
    found = {r.doc_id: r.language for r in with_languages(docs, model).collect()}
    assert all(found[i].main == lang and 0 < found[i].score <= 1 for i, _, lang, _ in rows[:240])

    first, second = prose("aa", 30, rng), prose("bb", 20, rng)
    mixed = [(1, f"{first} {second}"), (2, f"{first} {prose('cc', 1, rng)} {first}"), (3, None), (4, "12 – !?½"), (5, ""), (6, "漢字"), (7, first * 5_000), (7, first * 5_000)]
    got = with_languages(spark.createDataFrame(mixed, "doc_id long, text string"), model).orderBy("doc_id").collect()
    a, b = got[0].language.spans
    assert (a.lang, b.lang, a.start, a.end, b.end) == ("aa", "bb", 0, b.start, len(mixed[0][1])) and abs(b.start - len(first) - 1) <= 12
    assert [s.lang for s in got[1].language.spans] == ["aa"]  # one foreign word is no span
    assert all(r.language.main == "und" and r.language.score == 0 and r.language.spans == [] for r in got[2:5])
    assert got[5].language.main in SYLLABLES and got[6].language.main == "aa"


def test_best_path_is_the_best_of_all(spark):
    rng = np.random.default_rng(2)
    scores = -rng.integers(0, 9, (12, 3)).astype(np.float32)
    at = np.array([0, 5, 6, 12])
    words = rng.integers(0, 12, 12)
    labels, total = best_paths(words, at, scores, 4.5)
    worth = lambda path, own: sum(scores[w, x] for w, x in zip(own, path)) - 4.5 * sum(x != y for x, y in zip(path, path[1:]))
    for i, (a, b) in enumerate(zip(at, at[1:])):
        best = max(worth(path, words[a:b]) for path in itertools.product(range(3), repeat=int(b - a)))
        assert worth(labels[a:b].tolist(), words[a:b]) == best
        assert np.array_equal(total[i], scores[words[a:b]].sum(axis=0))


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "words", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs)
    assert [r.language.main for r in with_languages(docs, model).collect()] == ["und"]
    assert with_languages(docs.limit(0), model).count() == 0
