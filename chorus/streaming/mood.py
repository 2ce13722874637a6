"""Mood alerts of communities, kept current while comments arrive, some of them late.

Each comment counts as one value that names its day, whether it is negative,
and its community. ``live_counts`` keeps the totals of these values; the query
here follows the totals that change. A change of one day alters that day and
the seven after it, so their alerts are raised or withdrawn anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.functions.text import community
from chorus.operators import sentiment as SE
from chorus.operators.mood import PAST_DAYS, mood_alerts, utc_day
from chorus.streaming.io import CATCH_UP, BatchTable
from chorus.streaming.live_counts import TOTALS, Totals
from chorus.streaming.services import POSITION, earliest

COLUMNS = ["comments", "negative", "past_comments", "past_negative", "rise", "alert"]


def mood_enricher(lexicon: DataFrame):
    """Publish one value per comment, such as ``2030-04-01 1 news``; none without a community."""

    def enrich(records: DataFrame) -> DataFrame:
        first = earliest(records)
        negative = (F.col("class") == "negative").cast("int")
        name = community(F.col("subreddit"))
        value = F.array(F.concat_ws(" ", utc_day(F.col("produced_at")), negative, name))
        classes = SE.sentiment_classify(first.select("id", "body"), lexicon).withColumnRenamed("sentiment", "class")
        values = F.when(name.isNotNull(), value).otherwise(F.array().cast("array<string>"))
        return first.join(classes, "id").select("id", *POSITION, values.alias("values"))

    return enrich


def _named(values: DataFrame) -> DataFrame:
    part = F.split("value", " ", 3)
    return values.withColumns({"day": part[0].cast("date"), "bad": part[1].cast("long"), "community": part[2]})


def start_alerts(spark: SparkSession, totals: Totals, alerts: BatchTable, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store the alerts that change with ``totals``; a day that lost its last comment is stored without counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        changed = _named(batch.select("value")).select("community", "day").distinct().persist()
        counts = _named(totals.read(batch.sparkSession)).join(changed.select("community").distinct(), "community", "left_semi")
        daily = counts.groupBy("community", "day").agg(F.sum("qty").alias("comments"), F.sum(F.col("qty") * F.col("bad")).alias("negative"))
        days = F.posexplode(F.sequence("day", F.date_add("day", PAST_DAYS))).alias("later", "day")
        affected = changed.select("community", days).groupBy("community", "day").agg(F.min("later").alias("later"))
        rows = affected.join(mood_alerts(daily), ["community", "day"], "left").where("comments is not null or later = 0")
        alerts.write(rows.drop("later"), batch_id)
        changed.unpersist()

    query = totals.changed.read_stream(spark, TOTALS).writeStream.foreachBatch(handle)
    return query.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start()


def current_alerts(spark: SparkSession, alerts: BatchTable) -> DataFrame:
    """The alerts as last stored, one row for each community and day that has comments."""
    newest = alerts.read(spark).groupBy("community", "day").agg(F.max_by(F.struct(*COLUMNS), "batch_id").alias("a"))
    return newest.select("community", "day", "a.*").where("comments is not null")
