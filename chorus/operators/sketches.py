"""Bounded-memory estimates: heavy hitters, distinct counts, quantiles.

Heavy hitters come from Spark's frequent-items sketch (``approx_top_k``),
which every task fills for its own rows before the sketches are merged, so
memory is bounded whatever the vocabulary size.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
quantiles Spark's ``percentile_approx``; both are partial aggregates
merged after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = 0.001
MOST_TRACKED = 1_000_000  # the most values that approx_top_k can track


def heavy_hitter_counts(values: DataFrame, col: str, eps: float = EPS) -> DataFrame:
    """(col, est) for every value that makes up ``eps`` of all rows, and possibly more.

    ``est`` is off by less than ``eps / 4`` of all rows.
    """
    tracked = min(math.ceil(16 / eps), MOST_TRACKED)
    top = F.expr(f"approx_top_k({col}, {tracked}, {tracked})")
    found = values.where(F.col(col).isNotNull()).agg(top.alias("_top")).select(F.explode("_top").alias("_t"))
    return found.select(F.col("_t.item").alias(col), F.col("_t.count").cast("long").alias("est"))


def top_values(values: DataFrame, col: str, n: int, eps: float = EPS) -> DataFrame:
    """(rank, col, est): ``n`` values with the highest estimates, ties by value.

    Where fewer than ``n`` values are frequent enough for an estimate, any
    others fill the places, counted exactly. Only these ``n`` rows pass
    through the driver.
    """
    best = heavy_hitter_counts(values, col, eps).orderBy(F.col("est").desc(), col).limit(n).collect()
    if len(best) < n:
        others = values.where(F.col(col).isNotNull() & ~F.col(col).isin([r[col] for r in best]))
        some = [r[col] for r in others.select(col).distinct().limit(n - len(best)).collect()]
        best += values.where(F.col(col).isin(some)).groupBy(col).agg(F.count("*").alias("est")).collect()
    best = sorted(((r[col], r["est"]) for r in best), key=lambda x: (-x[1], x[0]))
    ranked = [(i, value, est) for i, (value, est) in enumerate(best, 1)]
    return values.sparkSession.createDataFrame(ranked, f"rank int, {col} string, est long")


def distinct_per_group(df: DataFrame, group: str, col: str, rsd: float = 0.01) -> DataFrame:
    """(group, overall, est): HyperLogLog distinct counts per group and overall.

    One rollup: ``overall`` is true on the grand-total row, which keeps it
    apart from the group whose key is null.
    """
    return (
        df.rollup(group)
        .agg(
            F.approx_count_distinct(col, rsd).alias("est"),
            F.grouping(group).alias("_g"),
        )
        .select(group, (F.col("_g") == 1).alias("overall"), F.col("est").cast("long"))
    )


def quantiles(df: DataFrame, col: str, ps: list[float], accuracy: int = 10_000) -> DataFrame:
    """(p, value): approximate quantiles, rank error about 1 / ``accuracy``."""
    arr = df.agg(F.percentile_approx(col, [float(p) for p in ps], accuracy).alias("_q"))
    return arr.select(
        F.posexplode("_q").alias("_i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in ps]), F.col("_i") + 1).alias("p"),
        "value",
    )
