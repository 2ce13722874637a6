import random
import re

import pytest

from chorus.llm.near_duplicates import similar_documents


def brute_force(rows, k, percent):
    """Components by comparing all pairs of whole shingle sets."""
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + k]) for i in range(len(w) - k + 1)} if len(w) >= k else {tuple(w)} if w else set())
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                group[top(i)] = top(j)
    low = {}
    for i, (doc, _) in enumerate(rows):
        low[top(i)] = min(low.get(top(i), doc), doc)
    return sorted((doc, len(sets[i]), low[top(i)]) for i, (doc, _) in enumerate(rows))


@pytest.mark.parametrize("k,percent", [(4, 85), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, k, percent):
    rng = random.Random(percent)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    common = [word() for _ in range(60)]
    texts = [None, "", "  \n", "one", "One", "two words", "é É", "é é", "A b c d", "a B c d\t"]
    for n in (3, 6, 7, 9, 20, 60, 130, 400):
        for _ in range(4):
            base = [word() for _ in range(n)]
            texts.append(" ".join(base))
            for _ in range(12):  # copies near and on both sides of the limit, also copies of copies
                copy = list(base)
                for _ in range(rng.randrange(0, 2 + n // 18)):
                    copy[rng.randrange(len(copy))] = word()
                if rng.random() < 0.3:
                    copy += [word() for _ in range(rng.randrange(1 + n // 6))]
                texts.append(" ".join(copy))
                base = copy if rng.random() < 0.3 else base
    texts += [" ".join(common + [word() for _ in range(rng.randrange(4, 16))]) for _ in range(60)]  # one passage fills most of each
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    rows += rows[:5]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = sorted(map(tuple, similar_documents(docs, k, percent).collect()))
    assert got == brute_force(rows, k, percent)


def test_no_documents(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
