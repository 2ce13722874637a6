import random
import re
from collections import Counter

import numpy as np

from chorus.llm.phrases import Summary, collocations

SCHEMA = "text string, lang string, doc_id long, n long, phrase string"


def counted(rows, least, top):
    """The same result from exact counts of every run of words."""
    found, total = {}, Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            runs = found.setdefault(lang, Counter())
            runs.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    result = []
    for lang, runs in found.items():
        phrases = {p: a for p, a in runs.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k]: 0 for p in phrases for k in range(2, len(p)) for i in range(len(p) - k + 1)}
        for p, a in phrases.items():
            for q in {p[i : i + k] for k in range(2, len(p)) for i in range(len(p) - k + 1)}:
                inner[q] = max(inner[q], a)
        best = []
        for p, a in phrases.items():
            if 100 * inner.get(p, 0) >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (runs[p[:k]] + runs[p[k:]]), k, runs[p[:k]], runs[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            result.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(result)


def test_equals_exact_counts(spark):
    rng = random.Random(5)
    pieces = ["new york", "New  York city", "the", "a", "of\tthe", "état", "ÉTAT", "漢字", "x" * 50, " ", "in spite of", ".", ",", "\n", "\r\n", "\x0b", "?!"]
    rows = [(" ".join(rng.choice(pieces) for _ in range(rng.randrange(80))), rng.choice(["en", "fr", None, "und"]), i, 1, "p") for i in range(300)]
    rows += [(None, "en", 1, 1, "p"), ("", "xx", 2, 1, "p"), (" \t", None, 3, 1, "p"), ("to be or " * 40_000, "long", 4, 1, "p")] + [rows[7]] * 3
    docs = spark.createDataFrame(rows, SCHEMA)
    for least, top, partitions in ((30, 2_000, 3), (5, 40, 8)):
        got = sorted(tuple(r) for r in collocations(docs, least, top, partitions, filter_bytes=64).collect())
        assert got == counted(rows, least, top) and len(got) > 20


def test_empty_table_gives_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(1)
    keys = np.concatenate([np.repeat(np.arange(20), 100), rng.integers(100, 5_000, 30_000)]).astype(np.uint32)
    rng.shuffle(keys)
    summary = Summary(len(keys) // 100 + 1)
    for part in np.array_split(keys, 50):
        summary.add(part, np.ones(len(part), np.int64))
        summary.merge()
        assert len(summary.keys) <= summary.capacity
    assert set(range(20)) <= set(summary.at_least(100).tolist())
