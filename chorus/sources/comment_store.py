"""Stored comments with their keywords, labels and counts, from which a user can be erased.

Every table is divided into parts by comment id (the counts by name), and each
part is a folder. Erasing writes only the parts that hold an erased comment
anew, then reads them in place of the old ones and deletes those, so no file
keeps an erased text. Counts are corrected by what the erased comments had
added, not made again from all comments.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast
from chorus.operators import keywords as K
from chorus.operators import records
from chorus.operators.labels import parse_label_keys
from chorus.operators.records import POSITION
from chorus.schemas import COMMENT_FIELDS
from chorus.session import work_dir

VALUES = "id long, log_partition int, log_offset long, values array<string>, replaced array<string>"
TABLES = {
    "comments": "id long, log_partition int, log_offset long, produced_at timestamp, " + ", ".join(f"{c} string" for c in COMMENT_FIELDS),
    "quarantine": "id long, log_partition int, log_offset long, produced_at timestamp, corrupt_record string",
    "keyword": VALUES,
    "sentiment": VALUES,
    "counts": "report string, name string, qty long",
    "forgotten": "id long",
}


def mentions(text: Column, user: str) -> Column:
    """Whether a text names the user, in any case and not as a part of a longer name."""
    return F.coalesce(text.rlike(rf"(?i)(?<![A-Za-z0-9_-])\Q{user}\E(?![A-Za-z0-9_-])"), F.lit(False))


class CommentStore:
    """A store in a new folder of its own; it deletes only files that it has written itself."""

    def __init__(self, spark: SparkSession, stop_words: DataFrame, parts: int = 64):
        self.spark, self.stop_words, self.parts = spark, stop_words, parts
        self.root = work_dir(spark, "comment_store")
        self.live: dict[str, list[str]] = {table: [] for table in TABLES}

    def _part(self, table: str) -> Column:
        return F.pmod(F.hash("name" if table == "counts" else "id"), F.lit(self.parts))

    def _write(self, table: str, rows: DataFrame) -> list[str]:
        """Store rows and return the folders of their parts, which no reader sees yet."""
        folder = f"{self.root}/{table}/{uuid.uuid4().hex}"
        columns = self._read(table, []).columns
        rows.select(*columns, self._part(table).alias("part")).hint("rebalance", F.col("part")).write.partitionBy("part").parquet(folder)
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/part=*")
        return [found.getPath().toString() for found in self._files(pattern).globStatus(pattern)]

    def _files(self, path):
        return path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(TABLES[table]).parquet(*folders) if folders else self.spark.createDataFrame([], TABLES[table])

    def read(self, table: str) -> DataFrame:
        return self._read(table, self.live[table])

    def counts(self) -> DataFrame:
        """(report, name, qty): comments per keyword and per outside label."""
        return self.read("counts").groupBy("report", "name").agg(F.sum("qty").alias("qty")).where("qty > 0")

    def _held(self, report: str) -> DataFrame:
        """(id, held): the values that count for each comment, from its first record or its latest label."""
        pick = F.max if report == "sentiment" else F.min
        return self.read(report).groupBy("id").agg(pick(F.struct(*POSITION, "values")).alias("held"))

    def _ahead(self, report: str, rows: DataFrame) -> DataFrame:
        """The rows that count instead of what is stored for their id, with the values that they replace."""
        place, held = F.struct(*POSITION), F.struct("held.log_partition", "held.log_offset")
        ahead = place > held if report == "sentiment" else place < held
        found = rows.join(self._held(report), "id", "left").where(F.col("held").isNull() | ahead)
        return found.withColumn("replaced", F.col("held.values")).drop("held")

    def land(self, log: DataFrame, labels: DataFrame) -> None:
        """Add landed records and outside labels, but none of a forgotten comment.

        Records that are landed again change no count.
        """
        forgotten = bounded_broadcast(self.read("forgotten"))
        log = log.join(forgotten, "id", "left_anti")
        labels = parse_label_keys(labels)[0].join(forgotten, "id", "left_anti")
        valid = log.where(F.col("corrupt_record").isNull())
        first = self._ahead("keyword", records.comment_dedupe(log))
        keywords = K.extract_keywords(first, self.stop_words).withColumnRenamed("keywords", "values")
        latest = labels.groupBy("id").agg(F.max(F.struct(*POSITION, F.array("sentiment").alias("values"))).alias("l")).select("id", "l.*")
        added = {
            "comments": self._write("comments", records.distinct_positions(valid)),
            "quarantine": self._write("quarantine", records.undecodable(log)),
            "keyword": self._write("keyword", first.select("id", *POSITION, "replaced").join(keywords, "id")),
            "sentiment": self._write("sentiment", self._ahead("sentiment", latest)),
        }
        changes = self._read("counts", [])
        for report in ("keyword", "sentiment"):
            rows = self._read(report, added[report])
            gained, lost = (rows.select(F.lit(report).alias("report"), F.explode(c).alias("name"), F.lit(n).alias("qty")) for c, n in (("values", 1), ("replaced", -1)))
            changes = changes.unionByName(gained).unionByName(lost)
        added["counts"] = self._write("counts", changes.groupBy("report", "name").agg(F.sum("qty").alias("qty")))
        for table, folders in added.items():
            self.live[table] = self.live[table] + folders

    def forget(self, user: str) -> None:
        """Erase all comments of which any record mentions ``user``, and keep them out from now on."""
        said = self.read("comments").where(mentions(F.col("body"), user)).select("id")
        broken = self.read("quarantine").where(mentions(F.col("corrupt_record"), user)).select("id")
        found = self._write("forgotten", said.union(broken).distinct())
        if not found:
            return
        ids = bounded_broadcast(self._read("forgotten", found))
        lost = self._read("counts", [])
        for report in ("keyword", "sentiment"):
            values = self._held(report).join(ids, "id", "left_semi").select(F.lit(report).alias("report"), F.explode("held.values").alias("name"))
            lost = lost.unionByName(values.groupBy("report", "name").agg((-F.count("*")).alias("qty")))
        old, new = {}, {}
        for table in ("comments", "quarantine", "keyword", "sentiment", "counts"):
            of = lost if table == "counts" else ids
            touched = {f"part={row.part}" for row in of.select(self._part(table).alias("part")).distinct().collect()}
            old[table] = [folder for folder in self.live[table] if folder.rsplit("/", 1)[1] in touched]
            rows = self._read(table, old[table])
            if table == "counts":
                rows = rows.unionByName(lost).groupBy("report", "name").agg(F.sum("qty").alias("qty")).where("qty > 0")
            else:
                rows = rows.join(ids, "id", "left_anti")
            new[table] = self._write(table, rows)
        self.live["forgotten"] = self.live["forgotten"] + found
        for table in new:
            self.live[table] = [folder for folder in self.live[table] if folder not in old[table]] + new[table]
        for folder in sum(old.values(), []):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            if not self._files(path).delete(path, True):
                raise OSError(f"could not delete {folder}")
