
from chorus.operators import keywords as K
from chorus.operators import sketches
from chorus.plans import keyword_jobs, sketch_jobs


def test_heavy_hitters_within_bound(spark, sf01):
    exploded = keyword_jobs.explode_keywords(spark, sf01).checkpoint()
    n = exploded.count()
    exact = {r.keyword: r.qty for r in K.keyword_counts(exploded).collect()}
    est = {r.keyword: r.est for r in sketches.heavy_hitter_counts(exploded, "keyword").collect()}
    for kw, q in exact.items():
        if q >= 0.001 * n:
            assert kw in est
    for kw, e in est.items():
        assert abs(e - exact[kw]) <= 0.001 * n


def test_heavy_value_among_rare_ones(spark):
    # Made-up stream of values: one heavy value among many rare ones, and nulls.
    values = spark.createDataFrame(
        [("hot",)] * 300 + [(f"v{i}",) for i in range(3000)] + [(None,)] * 9, "keyword string"
    ).repartition(4)
    est = {r.keyword: r.est for r in sketches.heavy_hitter_counts(values, "keyword", 0.01).collect()}
    assert None not in est and abs(est["hot"] - 300) <= 33


def test_top_values_fill_up_where_none_is_frequent(spark):
    flat = spark.range(40_000).selectExpr("concat('v', id) as keyword")
    top = sketches.top_values(flat, "keyword", 10).collect()
    assert [r["rank"] for r in top] == list(range(1, 11)) and len({r.keyword for r in top}) == 10
    assert all(abs(r.est - 1) <= 40 for r in top)
    few = sketches.top_values(spark.createDataFrame([("b",), ("a",), ("b",)], "keyword string"), "keyword", 10)
    assert [tuple(r) for r in few.collect()] == [(1, "b", 2), (2, "a", 1)]
    assert sketches.top_values(flat.limit(0), "keyword", 10).count() == 0


def test_distinct_estimates(spark, sf01):
    est = sketch_jobs.approx_distinct_keywords(spark, sf01)
    overall = est.where("overall").first().est
    exact = keyword_jobs.explode_keywords(spark, sf01).select("keyword").distinct().count()
    assert abs(overall - exact) <= 0.05 * exact


def test_latency_quantiles_ranks(spark, sf01):
    q = {r.p: r.delay_seconds for r in sketch_jobs.approx_label_latency(spark, sf01).collect()}
    assert set(q) == {0.5, 0.9, 0.99}
    assert q[0.5] <= q[0.9] <= q[0.99]
