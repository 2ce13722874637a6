"""Days on which a community's comments are more negative than in the week before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PAST_DAYS = 7


def utc_day(moment: Column) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def mood_alerts(daily: DataFrame, least: int = 20, limit: float = 3.0) -> DataFrame:
    """Compare each day's share of negative comments with that of the seven days before.

    ``daily`` has a row (``community``, ``day``, ``comments``, ``negative``)
    for each day with comments. ``rise`` is the difference of the two shares
    over its standard error, as in the test of two proportions. It is null if
    either side has fewer than ``least`` comments, or if all or none are
    negative. A day is an ``alert`` if ``rise`` is above ``limit``.
    """
    week = Window.partitionBy("community").orderBy(F.unix_date("day")).rangeBetween(-PAST_DAYS, -1)
    past = [F.coalesce(F.sum(name).over(week), F.lit(0)).alias(f"past_{name}") for name in ("comments", "negative")]
    known = daily.select("community", "day", "comments", "negative", *past)
    n, past_n = F.col("comments"), F.col("past_comments")
    bad, past_bad = F.col("negative"), F.col("past_negative")
    share = (bad + past_bad) / (n + past_n)
    rise = (bad / n - past_bad / past_n) / F.sqrt(share * (1 - share) * (1 / n + 1 / past_n))
    enough = (n >= least) & (past_n >= least) & (bad + past_bad > 0) & (bad + past_bad < n + past_n)
    return known.withColumn("rise", F.when(enough, rise)).withColumn("alert", F.coalesce(F.col("rise") > limit, F.lit(False)))
