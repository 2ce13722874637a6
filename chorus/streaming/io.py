"""Stream sources and an idempotent per-batch table sink."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chorus.schemas import COMMENT_LOG, SENTIMENT_OUT

CATCH_UP = {"availableNow": True}


def comment_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    """The landed comment stream from its earliest file, declared schema, no inference."""
    # A folder that grows batch by batch has a sub-folder for each.
    reader = spark.readStream.schema(COMMENT_LOG).option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def label_stream(
    spark: SparkSession, folder: str, glob: str = "*.parquet", max_files: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(SENTIMENT_OUT).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


class BatchTable:
    """A table made of one sub-folder per micro-batch, ``batch_id=<n>``.

    A batch is written beside the table and appears in it at once, whole.
    A batch replayed after a failure is left as it was first published, so
    neither readers nor streams that follow the table see a row twice.
    Readers see the union of all batches.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        paths = df.sparkSession._jvm.org.apache.hadoop.fs
        final = paths.Path(f"{self.path}/batch_id={batch_id}")
        files = final.getFileSystem(df.sparkSession._jsparkSession.sessionState().newHadoopConf())
        if files.exists(final):
            return
        unpublished = f"{self.path}/_unpublished/{uuid.uuid4().hex}"
        df.write.parquet(unpublished)
        if not files.rename(paths.Path(unpublished), final):
            raise OSError(f"could not publish {final}")

    def create(self, spark: SparkSession) -> None:
        """Make the table's folder, so that a stream can follow it before its first batch."""
        path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).mkdirs(path)

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.option("basePath", self.path).parquet(f"{self.path}/batch_id=*")

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows stored for one batch."""
        return spark.read.parquet(f"{self.path}/batch_id={batch_id}")

    def newest(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The last batch published, or the last one before batch ``before``."""
        paths = spark._jvm.org.apache.hadoop.fs
        pattern = paths.Path(f"{self.path}/batch_id=*")
        found = pattern.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(pattern)
        numbers = [int(x.getPath().getName().split("=")[1]) for x in found or []]
        return max((n for n in numbers if before is None or n < before), default=None)

    def read_stream(self, spark: SparkSession, schema) -> DataFrame:
        """The batches as a stream; it may start before the first one."""
        self.create(spark)
        return spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(self.path)


def run_chain(starts: list[Callable[[], StreamingQuery]], trigger: dict | None = None) -> None:
    """Run queries of which each follows what the one before it stores.

    To catch up, each runs to its end before the next begins. Live, they all
    run at once, until one of them stops or fails; then the others stop too.
    """
    if trigger is None or "availableNow" in trigger or "once" in trigger:
        for start in starts:
            run_available(start())
        return
    queries = []
    try:
        for start in starts:
            queries.append(start())
        while all(query.isActive for query in queries):
            time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
