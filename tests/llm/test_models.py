import random

import pytest

from chorus.llm.quality_model import fit_quality, quality_score
from chorus.llm.toxicity import fit_severity, with_severity
from pyspark.sql import functions as F


def documents(n, seed):
    """Made-up prose; every third text is junk of some kind, every fifth holds invented insults."""
    rng, rows = random.Random(seed), []
    word = lambda k=9: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randrange(2, k)))
    for i in range(n):
        words = [word() for _ in range(rng.randrange(15, 200))]
        poor, toxic = i % 3 == 0, i % 5 == 0
        if toxic:
            for _ in range(rng.randrange(1, 7)):
                words[rng.randrange(len(words))] = rng.choice(["blorgend", "Blorgish,", "zwackel!", "zwackelt"])
        if poor:
            words = [w + "###" for w in words] if i % 2 else [w for w in words for _ in range(6)]
        rows.append((i + seed * 10_000, " ".join(words) + ".", int(not poor), int(toxic)))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    schema = "doc_id long, text string, quality int, toxic int"
    known, new = (spark.createDataFrame(documents(900, s), schema) for s in (1, 2))
    docs, labels = known.select("doc_id", "text"), known.select("doc_id", "quality", "toxic").union(spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int"))
    model = fit_quality(docs, labels)
    scored = new.withColumn("score", quality_score(F.col("text"), model)).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.97 * len(scored)
    severity = fit_severity(docs, labels)
    graded = with_severity(new, severity).collect()
    truth = {r.doc_id: r.toxic for r in new.collect()}
    assert sum(r.toxic == truth[r.doc_id] for r in graded) >= 0.97 * len(graded)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, " \n"), (4, "x" * 300_000), (4, "x" * 300_000)], "doc_id long, text string")
    rows = with_severity(odd.withColumn("score", quality_score(F.col("text"), model)), severity).collect()
    assert len(rows) == 5 and all(0 <= r.score <= 1 and 0 <= r.severity <= 3 and r.toxic == 0 for r in rows)
    assert with_severity(odd.limit(0), severity).count() == 0


def test_one_kind_of_label_is_refused(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c")], "doc_id long, text string")
    with pytest.raises(ValueError):
        fit_quality(docs, docs.select("doc_id", F.lit(1).alias("quality")))
