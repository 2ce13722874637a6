"""Nearest vectors by largest inner product, found with forests of hash prefixes.

Rows are dealt by hash to shards, and each shard keeps a forest: per tree
an array of long hash strings (signs of random projections), sorted. A
query descends in every tree to the rows that share its longest prefix,
then goes up one bit in all trees at once until they offer enough
candidates. Rows with a common prefix lie next to each other, so queries
that ended at the same place are scored together. Exact scores decide.

The candidates asked for are a share of the shard, so recall does not
fall as a table grows. Queries meet the rows in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.session import cut_lineage

BITS = 32
SHARD_ROWS = 8_000
BLOCK_QUERIES = 5_000


class Forest:
    """Sorted hash strings of some rows, for each of several trees."""

    def __init__(self, rows: np.ndarray, trees: int):
        norms = np.linalg.norm(rows, axis=1)
        self.rows = rows
        # One more component gives all rows the same length; the closest direction is then the largest product.
        scale = norms.max()
        level = np.column_stack([rows / scale, np.sqrt(np.maximum(1 - (norms / scale) ** 2, 0))])
        self.planes = np.random.default_rng(7).standard_normal((trees, level.shape[1], BITS))
        codes = [self._code(level, p) for p in self.planes]
        self.order = [np.argsort(c, kind="stable") for c in codes]
        self.codes = [c[o] for c, o in zip(codes, self.order)]

    @staticmethod
    def _code(x: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return (x @ planes > 0) @ (1 << np.arange(BITS, dtype=np.int64)[::-1])

    def ranges(self, queries: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """For each tree and query, where its candidates begin and end in the tree's order."""
        q = np.column_stack([queries, np.zeros(len(queries))])
        codes = [self._code(q, p) for p in self.planes]
        low, high = np.zeros((2, len(codes), len(q)), np.int64)
        open_ = np.ones(len(q), bool)
        for shift in range(BITS + 1):  # one bit less of the prefix each time, in all trees at once
            for t, code in enumerate(codes):
                start = code[open_] >> shift << shift
                low[t, open_] = np.searchsorted(self.codes[t], start)
                high[t, open_] = np.searchsorted(self.codes[t], start + (1 << shift))
            open_ &= (high - low).sum(axis=0) < wanted
            if not open_.any():
                break
        return low, high

    def search(self, queries: np.ndarray, k: int, effort: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of the ``k`` best candidates of each query, and of those as good as the last."""
        trees, rows = len(self.planes), len(self.rows)
        low, high = self.ranges(queries, min(max(effort * rows, trees * 2 * k), trees * rows))
        found = []
        for t, order in enumerate(self.order):
            places, group = np.unique(np.stack([low[t], high[t]]), axis=1, return_inverse=True)
            for g, (a, b) in enumerate(places.T):
                if a == b:
                    continue
                asked = np.flatnonzero(group.ravel() == g)
                scores = queries[asked] @ self.rows[order[a:b]].T
                least = np.partition(scores, b - a - k, axis=1)[:, b - a - k, None] if b - a > k else -np.inf
                i, j = np.nonzero(scores >= least)
                found.append((asked[i], order[a + j], scores[i, j]))
        query, row, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        _, once = np.unique(query * len(self.rows) + row, return_index=True)
        query, row, score = query[once], row[once], score[once]
        counts = np.bincount(query, minlength=len(queries))
        full = np.flatnonzero(counts >= k)  # trees offer k each: only the best of all trees go on
        least = np.full(len(queries), -np.inf)
        least[full] = score[np.lexsort((-score, query))][(np.cumsum(counts) - counts)[full] + k - 1]
        best = score >= least[query]
        return query[best], row[best], score[best]


def usable(vector: Column) -> Column:
    """True for a vector of finite numbers that are not all zero."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, trees: int = 12, effort: float = 1.5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows found for each query row: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A row is no candidate of its own query; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite number take
    no part, and vectors of different length never meet. Equal vectors are
    searched once, so a vector that fills a large part of the table costs
    no more than another. ``effort`` is how many candidates the trees
    together offer, as a multiple of all rows and with repeats; vectors
    with clear neighbourhoods need much less than the default, which
    suits vectors without any.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(usable(F.col(vector))).select(F.col(key).cast("long").alias("id"), is_query.alias("asks"), F.col(vector).alias("v"))
    rows = rows.withColumn("same", F.xxhash64("v"))
    first_ids = Window.partitionBy("same").orderBy("id")
    ids = rows.select("same", "id").distinct().withColumn("n", F.row_number().over(first_ids)).filter(F.col("n") <= k + 1)
    ids = ids.groupBy("same").agg(F.sort_array(F.collect_list("id")).alias("ids"))  # more of one vector can't be in a result
    kinds = rows.groupBy("same").agg(F.any_value("v").alias("v"), F.max("asks").alias("asks")).join(ids, "same")
    kinds = cut_lineage(spark, kinds.withColumn("size", F.size("v")), "vectors")

    counts = kinds.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    shards, blocks = (max(1, -(-n // most)) for n, most in ((counts["rows"], SHARD_ROWS), (counts["queries"], BLOCK_QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("same", F.lit(1)), F.lit(n)).cast("int")
    held = kinds.select("size", dealt(shards).alias("shard"), every(blocks).alias("block"), F.lit(False).alias("asks"), "same", "v")
    asked = kinds.filter("asks").select("size", every(shards).alias("shard"), dealt(blocks).alias("block"), F.lit(True).alias("asks"), "same", "v")

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        same = table.column("same").to_numpy()
        flat = table.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False)
        v = flat.astype(np.float64).reshape(len(asks), -1)
        if asks.all() or not asks.any():
            return pa.table({"asked": pa.array([], pa.int64()), "same": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        query, row, score = Forest(v[~asks], trees).search(v[asks], k + 1, effort)
        return pa.table({"asked": same[asks][query], "same": same[~asks][row], "score": score})

    found = held.union(asked).groupBy("size", "shard", "block").applyInArrow(search, "asked long, same long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "id")
    listed = found.join(kinds.select("same", "ids"), "same").select("asked", "score", F.explode("ids").alias("id"))
    listed = listed.withColumn("n", F.row_number().over(best)).filter(F.col("n") <= k + 1)
    lists = listed.groupBy("asked").agg(F.sort_array(F.collect_list(F.struct("n", "id", "score"))).alias("found"))
    queries = rows.filter("asks").select("same", F.col("id").alias("query_id")).distinct()
    others = F.slice(F.filter("found", lambda x: x["id"] != F.col("query_id")), 1, k)
    each = queries.join(lists, queries["same"] == lists["asked"]).select("query_id", F.posexplode(others).alias("at", "f"))
    return each.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("f.id").alias("vec_id"), F.col("f.score").alias("score"))


ship_by_value(__name__)
