from pyspark.sql import functions as F

from chorus.functions import sizing


def test_texts_stay_in_small_parts_when_the_session_shuffles_into_many(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TEXT_PER_TASK", 100)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        texts = spark.range(300).groupBy("id").agg(F.first(F.lit("ten letter")).alias("body"))
        found = sizing.bounded_texts(texts, "id", "body")
        assert found.rdd.getNumPartitions() >= 30
        assert found.count() == 300
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
