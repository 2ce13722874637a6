from chorus.plans import keyword_jobs, language_jobs, sentiment_jobs

PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm_and_partitioned(spark, sf01):
    for job in (keyword_jobs.keyword_counts, language_jobs.language_counts, sentiment_jobs.sentiment_counts):
        text = plan_text(job(spark, sf01))
        for node in PYTHON_NODES:
            assert node not in text, (job.__name__, node)
        assert "SinglePartition" not in text, job.__name__


def test_filters_and_columns_reach_the_scan(spark, sf01):
    df = keyword_jobs.keyword_counts(spark, sf01)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNull(corrupt_record)" in text
    assert "controversiality" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_group_top_k_limits_before_the_shuffle(spark, sf01):
    text = plan_text(keyword_jobs.top_keywords_by_subreddit(spark, sf01))
    # Partial aggregation of (community, keyword) counts and a partial group
    # limit run before their exchanges, so a hot community sends summaries.
    assert "WindowGroupLimit" in text
    assert text.count("HashAggregate") >= 2


def test_dedupe_limits_copies_before_the_shuffle(spark, sf01):
    from chorus.plans import record_jobs

    text = plan_text(record_jobs.comment_dedupe(spark, sf01))
    assert "WindowGroupLimit" in text
