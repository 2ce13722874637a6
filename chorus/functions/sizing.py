"""Size-checked broadcasts and tasks.

A lookup side is broadcast only after counting that it holds at most a
given number of rows; above that bound the join is left to Spark, which
shuffles both sides instead of shipping an unbounded table to every task.

Steps that make many rows of each text get parts with a bounded amount of
text, so a task's memory does not grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound for lookup tables (stop words, lexicons, names, profiles).
LOOKUP_ROW_LIMIT = 200_000

# Characters of text for one task. Sorting the words of so much takes a few hundred MB.
TEXT_PER_TASK = 8_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = LOOKUP_ROW_LIMIT) -> DataFrame:
    """Return ``df`` with a broadcast hint if it has at most ``max_rows`` rows."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def bounded_texts(df: DataFrame, key: str, text: str) -> DataFrame:
    """Return ``df`` hash-partitioned by ``key`` in parts of about ``TEXT_PER_TASK`` characters.

    The parts are asked for by number, since adaptive execution joins the
    partitions of any other shuffle by their compressed size, until each core
    has one. Only if all texts fit one task, ``df`` is returned as it is.
    """
    total = df.agg(F.sum(F.length(text))).first()[0] or 0
    parts = -(-total // TEXT_PER_TASK)
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), key) if parts > 1 else df
