"""Counts of the values that comments hold, kept current while records arrive.

A value is a language, a sentiment class or a keyword. Every comment id
counts with the values of one of its records, however many copies of it
arrive and in whatever order. The work is a chain of queries, each of which
reads only what the one before it has just stored:

1. a service publishes the values of every record;
2. ``start_moves`` keeps, for each id, the position and values that count
   now, and stores a change of +1 or -1 for each value gained or lost;
3. ``start_totals`` adds the changes up and stores the new totals of the
   values that changed.

So neither the texts nor earlier records are read again, and a trigger's
work grows with its own input. Every table gains a whole batch at a time, so
readers see the totals of one trigger or of the next, never a part.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.functions.shipping import ship_by_value
from chorus.streaming.by_id import follow_ids
from chorus.streaming.io import CATCH_UP, BatchTable

VALUES = "id long, log_partition int, log_offset long, values array<string>"
MOVES = "value string, id long, pos int, change int"
TOTALS = "value string, qty long, first struct<id:long,pos:int>, batch_id long"
RANKED = "value string, qty long, id long, pos int, listed boolean"


def _moves(latest: bool):
    """How the values of one id change with the records that arrive for it.

    Values are JSON text, which reaches Python much faster than arrays do.
    Most comments hold one of a few languages or classes, so the first
    short texts read are kept.
    """
    read = {}

    def changes(text: str, change: int) -> list[tuple]:
        found = read.get((text, change))
        if found is None:
            found = [(v, i, change) for i, v in enumerate(json.loads(text))]
            if len(text) <= 100 and len(read) < 1_000:
                read[text, change] = found
        return found

    def follow(records: list, before: tuple | None) -> tuple[tuple | None, list[tuple]]:
        now = before
        for partition, offset, values in records:
            place = (partition, offset)
            if now is None or (place > now[:2] if latest else place < now[:2]):
                now = (*place, values)
        if before is None:
            return now, changes(now[2], 1)
        if before[2] == now[2]:
            return now, []
        return now, changes(before[2], -1) + changes(now[2], 1)

    return follow


def start_moves(values: DataFrame, moves: BatchTable, checkpoint: str, trigger: dict | None = None, latest: bool = False) -> StreamingQuery:
    """Store what each trigger changes in the values that count.

    ``values`` is a stream of ``VALUES``. An id counts with its record at the
    smallest log position or, with ``latest``, at the largest.
    """
    records = values.select("id", "log_partition", "log_offset", F.to_json("values").alias("values"))
    changed = follow_ids(records, _moves(latest), "value string, pos int, change int").select("value", "id", "pos", "change")
    query = changed.writeStream.outputMode("update").foreachBatch(moves.write)
    return query.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start()


class Totals:
    """The number of comments for each value: changed rows of every trigger, and now and then a full copy to start from."""

    FULL_EVERY = 20

    def __init__(self, folder: str):
        self.sums, self.changed, self.full = (BatchTable(f"{folder}/{name}") for name in ("sums", "changed", "full"))

    def write(self, rows: DataFrame, batch_id: int) -> None:
        self.changed.write(rows, batch_id)
        if batch_id % self.FULL_EVERY == self.FULL_EVERY - 1:
            self.full.write(self.read(rows.sparkSession, batch_id), batch_id)

    def read(self, spark: SparkSession, last: int | None = None) -> DataFrame:
        """``value``, ``qty`` and the ``first`` comment id and place that hold it, for all values held."""
        full = self.full.newest(spark)
        rows = self.changed.read(spark, TOTALS).where(F.col("batch_id") > (-1 if full is None else full))
        if last is not None:
            rows = rows.where(F.col("batch_id") <= last)
        if full is not None:
            rows = rows.unionByName(self.full.read(spark, TOTALS).where(F.col("batch_id") == full))
        newest = rows.groupBy("value").agg(F.max_by(F.struct("qty", "first"), "batch_id").alias("t"))
        return newest.select("value", "t.qty", "t.first").where("qty > 0")


class TopList:
    """The most frequent values, kept from the totals that change.

    The list holds more values than are asked for, and the rank that no
    other value reaches. It is made anew from all totals only when so many
    of its values have fallen behind that rank that too few are left.
    """

    SPARE = 1_000

    def __init__(self, folder: str, size: int):
        self.versions, self.size = BatchTable(folder), size

    @staticmethod
    def _order(row) -> tuple:
        return -row.qty, row.id, row.pos, row.value

    def update(self, changed: DataFrame, totals: Totals, batch_id: int) -> None:
        spark = changed.sparkSession
        ranked = lambda rows: rows.select("value", "qty", "first.id", "first.pos", F.lit(True).alias("listed"))
        best = lambda rows: rows.orderBy(F.desc("qty"), "id", "pos", "value").limit(self.SPARE + 1).collect()
        version = self.versions.newest(spark, batch_id)
        old = [] if version is None else self.versions.read_batch(spark, version).collect()
        limit = next((row for row in old if not row.listed), None)
        old = [row for row in old if row.listed]
        found = ranked(changed.where("qty > 0"))
        if limit is not None:
            as_order = lambda *row: F.struct(*row).cast("struct<n:long,id:long,pos:int,value:string>")
            found = found.where(as_order(-F.col("qty"), "id", "pos", "value") < as_order(*map(F.lit, self._order(limit))))
        seen = {row.value for row in changed.where(F.col("value").isin([row.value for row in old])).select("value").collect()} if old else set()
        new = sorted([row for row in old if row.value not in seen] + best(found), key=self._order)
        if len(new) < self.size and limit is not None:
            new, limit = best(ranked(totals.read(spark, batch_id))), None
        if len(new) > self.SPARE:
            limit = new[self.SPARE]
        rows = [tuple(row) for row in new[: self.SPARE]] + ([(*limit[:4], False)] if limit is not None else [])
        self.versions.write(spark.createDataFrame(rows, RANKED).coalesce(1), batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """``rank``, ``value`` and ``qty`` of the list's first values; ties go to the value seen first."""
        version = self.versions.newest(spark)
        rows = spark.createDataFrame([], RANKED) if version is None else self.versions.read_batch(spark, version).where("listed")
        rank = F.row_number().over(Window.orderBy(F.desc("qty"), "id", "pos", "value")).cast("int")
        return rows.select(rank.alias("rank"), "value", "qty").where(F.col("rank") <= self.size)


def start_totals(
    spark: SparkSession, moves: BatchTable, totals: Totals, checkpoint: str, trigger: dict | None = None, top: TopList | None = None
) -> StreamingQuery:
    """Keep ``totals``, and the list ``top`` if there is one, current with the stored ``moves``."""
    held = F.struct("id", "pos")
    added = moves.read_stream(spark, MOVES).groupBy("value").agg(
        F.sum("change").alias("qty"),
        F.min(F.when(F.col("change") > 0, held)).alias("first"),
        F.min(F.when(F.col("change") < 0, held)).alias("lost"),
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        totals.sums.write(batch, batch_id)
        sums = totals.sums.read_batch(session, batch_id)
        rows = sums.select("value", "qty", "first")
        # The first comment of a value may no longer hold it; only then its earlier changes tell the next one.
        unsure = sums.where((F.col("first") == F.col("lost")) & (F.col("qty") > 0)).select("value")
        if not unsure.isEmpty():
            past = moves.read(session).join(unsure, "value", "left_semi")
            past = past.groupBy("value", "id", "pos").agg(F.sum("change").alias("n")).where("n > 0")
            next_first = past.groupBy("value").agg(F.min(held).alias("next"))
            rows = rows.join(next_first, "value", "left").select("value", "qty", F.coalesce("next", "first").alias("first"))
        totals.write(rows, batch_id)
        if top is not None:
            top.update(totals.changed.read_batch(session, batch_id), totals, batch_id)

    query = added.writeStream.outputMode("update").foreachBatch(handle)
    return query.option("checkpointLocation", checkpoint).trigger(**(trigger or CATCH_UP)).start()


ship_by_value(__name__)
