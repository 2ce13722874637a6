import random
import re

from pyspark.sql import functions as F

from chorus.llm.line_rules import apply_rules
from chorus.llm.source_mix import mix_sources
from corpus_pipeline import within_rules

WORD = r"[^\x20\x09-\x0D]+"


def measures(text):
    """The same measures, window by window."""
    words, lines, places = re.findall(WORD, text or ""), [x for x in (text or "").split("\n") if re.search(WORD, x)], {}
    for i in range(len(words) - 7):
        places.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + j for at in places.values() if len(at) > 1 for i in at for j in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a " * 8, "a " * 9, "a b c d e f g h a b c d e f g h", "x\n\nx\n x\nx", "\x0b漢字 #é\r\n# | <b>", "w " * 30_000]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d\t", "#"]) for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, source string, n_words int")
    for r in apply_rules(docs).collect():
        want = measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_lines_of_too_many_documents_are_removed_within_their_host(spark):
    line = "Read 7 more of our articles by " + " ".join(f"sign{c}" for c in "abcdefghijklmnopqrstuvwxyz")
    own = lambda i, n: " ".join(f"w{i}x{j}" for j in range(n))
    rows = [(i, f"{own(i, 5)}\n{line.replace('7', str(i))}", "a") for i in range(40)]
    rows += [(100 + i, f"{own(i, 60)}\n{line}", "a") for i in range(5)] + [(200 + i, f"{own(i, 5)}\n{line}", None) for i in range(8)]
    rows += [(300 + i, own(0, 50), "a") for i in range(60)]  # exact copies are one document
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.kept for r in apply_rules(docs, max_line_docs=10).collect()}
    assert sum(kept[i] for i in range(45 - 5)) <= 1
    assert all(kept[i] for i in kept if i >= 100)
    assert apply_rules(docs.limit(0)).count() == 0


def test_removed_lines_are_not_in_the_text_passed_on(spark):
    line = "Subscribe to our letter and read 5 more stories like this one"
    own = lambda i, k: " ".join(chr(97 + i % 26) + chr(97 + i // 26) + chr(97 + j) * k for j in range(15))
    rows = [(i, f"{own(i, 1)}\n\n{line}\n {own(i, 2)}\n{line.upper()}\n", "en", "a", 0) for i in range(120)] + [(200, None, "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert got[200].left_text is None
    left = [i for i in range(120) if got[i].left_text == f"{own(i, 1)}\n\n {own(i, 2)}\n"]
    assert len(left) == 119 and all(got[i].left_text == got[i].text for i in set(range(120)) - set(left))
    assert all(got[i].n_left_words == len(got[i].left_text.split()) for i in range(120))
    passed = within_rules(spark, docs, "").collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in passed} == {i: (got[i].left_text, len(got[i].left_text)) for i in range(120)}


def test_repeated_lines_are_removed_from_small_and_large_sources_alike(spark):
    line = "This story was first printed in our weekend paper"
    own = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(25)), lambda k: F.translate(F.concat_ws("x", "id", k), "0123456789", "abcdefghij")), " ")
    docs = spark.range(30_040).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") < 40, "small").otherwise("large").alias("source"),
        F.concat(own, F.when((F.col("id") % 40 < 20) & (F.col("id") < 80), f"\n{line}\nThank you").otherwise("")).alias("text"),
    )
    got = apply_rules(docs).filter(F.col("text").contains(line))
    left = got.groupBy("source").agg(F.count_if(F.col("left_text").contains(line)), F.count_if(F.col("left_text").contains("Thank you")), F.count("*")).collect()
    # A short line in 20 of 30,000 texts can be chance; in 20 of 40 it is not.
    assert {tuple(r) for r in left} == {("small", 1, 1, 20), ("large", 1, 20, 20)}


def test_mix_follows_weights_and_limits(spark):
    rng = random.Random(4)
    sizes = {"a": 40, "b": 900, "c": 500, "d": 3, None: 200, "empty": 0}
    rows = [(i, " ".join("w" * rng.randrange(1, 60)), s, 1.0) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(None, None, "a", 0.0), (9_999, "", "empty", 0.0), rows[5], rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    assert sorted(map(repr, got)) == sorted(map(repr, mix_sources(docs.repartition(5)).collect()))
    total, size = {}, {}
    for r in got:
        assert r.size == len(re.findall(WORD, r.text or "")) and 0 <= r["copies"] <= 3
        total[r.source] = total.get(r.source, 0) + r.size * r["copies"]
        size[r.source] = size.get(r.source, 0) + r.size
    order = sorted((s for s in size if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    want, free = {}, set(order)
    while True:  # share what is left by weight until no source is above its limit
        rest = sum(size.values()) - sum(want.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * size[s]}
        if not over:
            want |= share
            break
        want |= {s: 3 * size[s] for s in over}
        free -= over
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 * max(1, r.target) and r.source_size == size[r.source]
    assert all(abs(total[s] - want[s]) <= 60 for s in order)
    assert mix_sources(docs.filter(F.lit(False))).count() == 0
