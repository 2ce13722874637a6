import random
import re
from collections import Counter, defaultdict

from chorus.llm.divergence import source_divergence

SCHEMA = "text string, lang string, source string, value long, term string"


def compared(rows, top):
    """The same result, term by term for every pair of sources."""
    texts, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang].add(source)
        counts[lang, source].update(terms)
        texts[lang].update(set(terms))
    result, gap = [], lambda p, q: (p - q) * (p - q) // q
    for lang, sources in groups.items():
        kept = [t for t, n in texts[lang].items() if n >= 3]
        total = {s: sum(counts[lang, s][t] for t in kept) for s in sources}
        share = lambda n, of: 1 + 1_000_000_000 * (n + 1) // (of + len(kept))
        p = {s: [share(counts[lang, s][t], total[s]) for t in kept] for s in sources}
        q = [share(sum(counts[lang, s][t] for s in sources), sum(total.values())) for t in kept]
        for s in sources:
            pair = sorted((-sum(map(gap, p[s], p[t])), t.encode()) for t in sources if t != s)
            term = sorted((-gap(a, b), t.encode()) for t, a, b in zip(kept, p[s], q) if counts[lang, s][t] and a > b)[:top]
            result += [(lang, s, part, i.decode(), -v, n) for part, found in (("pair", pair), ("term", term)) for n, (v, i) in enumerate(found, 1)]
    return sorted(result)


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    words = ["a", "Be", "ça", "d'e", "x1y", "漢字", "É", "é"] + ["".join(rng.choice("abc") for _ in range(4)) for _ in range(60)]
    rows = []
    for i in range(400):
        source = rng.choice(["s1", "s1", "s1", "s2", "S2", "é", None, "", "few"])
        text = " ".join(rng.choice(words[: 10 + 7 * len(source or "")]) for _ in range(rng.randrange(60)))
        rows.append((text, rng.choice(["en", "fr", None]), source, 1, "t"))
    rows += [(None, "en", "silent", 1, "t"), ("", "none", "a", 1, "t"), ("12 3", "none", "b", 1, "t"), ("ab " * 50_000, "en", "s1", 1, "t")] + [rows[3]] * 4
    docs = spark.createDataFrame(rows, SCHEMA)
    got = sorted(tuple(r) for r in source_divergence(docs.repartition(5), top_terms=25).collect())
    assert got == compared(rows, 25)
    assert ("none", "a", "pair", "b", 0, 1) in got


def test_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
