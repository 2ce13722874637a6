"""Land CSV comment files as a comment stream, in the order in which the files arrive.

Record ids and log offsets go on from file to file and from trigger to
trigger: each trigger stores how many lines and records there are so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.functions.sizing import bounded_broadcast
from chorus.operators.records import SEQUENCE_BUCKET, global_sequence
from chorus.schemas import COMMENT_FIELDS, COMMENT_LOG
from chorus.sources import csv_comments as C
from chorus.streaming.io import CATCH_UP, BatchTable

FILES = "path string, modificationTime timestamp, length long, content binary"


class CsvLanding:
    """The tables that landing keeps in ``folder``: ``comments`` (the stream), ``quarantine``, and its progress."""

    def __init__(self, folder: str):
        self.scans, self.comments, self.quarantine, self.progress = (
            BatchTable(f"{folder}/{name}") for name in ("scans", "comments", "quarantine", "progress")
        )
        self.checkpoint = f"{folder}/landing-checkpoint"

    def land(self, files: DataFrame, batch_id: int) -> None:
        """Land one trigger's files (``path`` and ``modificationTime``), the earliest first, equal times by name."""
        spark = files.sparkSession
        version = self.progress.newest(spark, batch_id)
        lines, records = (0, 0) if version is None else self.progress.read_batch(spark, version).first()
        # Spark lists a trigger's files on the driver; maxFilesPerTrigger bounds them.
        name = F.element_at(F.split(F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B"))), "/"), -1)
        arrived = files.select("path", name.alias("file_name"), "modificationTime").collect()
        arrived.sort(key=lambda x: (x.modificationTime, x.file_name))
        self.scans.write(C.scan_csv(spark, [x.path for x in arrived]), batch_id)
        scan = self.scans.read_batch(spark, batch_id)
        self.quarantine.write(C.rejected_records(scan), batch_id)

        order = spark.createDataFrame([(x.file_name, i, x.modificationTime) for i, x in enumerate(arrived)], "file_name string, nth int, produced_at timestamp")
        before = F.coalesce(F.sum("lines").over(Window.orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        sizes = order.join(C.ingest_audit(scan).select("file_name", "lines", "accepted"), "file_name").checkpoint()
        starts = bounded_broadcast(sizes.select("file_name", "produced_at", (before + lines).alias("start")))
        accepted = C.accepted_records(scan).join(starts, "file_name").withColumn("id", F.col("id") + F.col("start"))
        numbered = global_sequence(accepted, ["id"], F.floor(F.col("id") / SEQUENCE_BUCKET), "log_offset")
        landed = numbered.withColumns(
            {"corrupt_record": F.lit(None).cast("string"), "log_partition": F.lit(0), "log_offset": F.col("log_offset") + records}
        )
        self.comments.write(landed.select("id", *COMMENT_FIELDS, "corrupt_record", "log_partition", "log_offset", "produced_at"), batch_id)
        total = sizes.agg(F.coalesce(F.sum("lines"), F.lit(0)) + lines, F.coalesce(F.sum("accepted"), F.lit(0)) + records)
        self.progress.write(total.toDF("lines", "records"), batch_id)

    def start(self, spark: SparkSession, folder: str, trigger: dict | None = None, max_files: int | None = None) -> StreamingQuery:
        """Follow the CSV files of ``folder``; those that arrive later need a later modification time."""
        self.comments.create(spark)
        reader = spark.readStream.format("binaryFile").schema(FILES).option("pathGlobFilter", "*.csv")
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Without its content column, this source lists files and reads none.
        files = reader.load(folder).select("path", "modificationTime")
        query = files.writeStream.foreachBatch(self.land).option("checkpointLocation", self.checkpoint)
        return query.trigger(**(trigger or CATCH_UP)).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """All comments landed so far."""
        return self.comments.read(spark, COMMENT_LOG).select(COMMENT_LOG.names)
