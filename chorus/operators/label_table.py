"""A per-comment label table kept current by merging batches by comment id.

The table holds every valid comment id with its keywords, and the outside
label with the largest (log_partition, log_offset) seen for it. Labels may
arrive before their comment, so every key's best label is kept and joined
in when the table is read.

Each merge writes only a delta as version ``v=<n>``: the comment ids not
seen in earlier versions (with their keywords) and the labels that beat
every stored label of their key. The table at version ``n`` is the union
of the deltas up to ``n``, with the best label per key. Writes therefore
grow with the batch, not with the table; a merge re-run for the same
version rewrites the same delta, and merging an input again adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.operators import records
from chorus.operators.labels import parse_label_keys

POSITION = ["log_partition", "log_offset"]
COMMENTS_SCHEMA = "id bigint, keywords array<string>"
LABELS_SCHEMA = (
    "id bigint, log_partition int, log_offset bigint, sentiment string, labelled_at timestamp"
)


class LabelTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keywords: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keywords = keywords

    def _deltas(self, name: str, schema: str, upto: int) -> DataFrame:
        """Union of the ``name`` deltas of versions 0..upto."""
        if upto < 0:
            return self.spark.createDataFrame([], schema)
        root = f"{self.path}/{name}"
        return (
            self.spark.read.schema(f"{schema}, v int")
            .option("basePath", root)
            .parquet(f"{root}/v=*")
            .where(F.col("v") <= upto)
            .drop("v")
        )

    def _best_labels(self, labels: DataFrame) -> DataFrame:
        w = Window.partitionBy("id").orderBy(*[F.col(c).desc() for c in POSITION])
        return labels.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")

    def merge(self, version: int, comment_rows: DataFrame, label_rows: DataFrame) -> None:
        """Merge landed comment rows and label rows as version ``version``."""
        known = self._deltas("comments", COMMENTS_SCHEMA, version - 1).select("id")
        fresh = records.comment_dedupe(comment_rows).join(known, "id", "left_anti")
        self.keywords(fresh).select("id", "keywords").write.mode("overwrite").parquet(
            f"{self.path}/comments/v={version}"
        )

        stored = self._best_labels(self._deltas("labels", LABELS_SCHEMA, version - 1))
        parsed, _ = parse_label_keys(label_rows)
        incoming = self._best_labels(
            parsed.select("id", *POSITION, "sentiment", F.col("produced_at").alias("labelled_at"))
        )
        s = stored.select("id", *[F.col(c).alias(f"_s_{c}") for c in POSITION])
        better = incoming.join(s, "id", "left").where(
            F.col("_s_log_partition").isNull()
            | (F.struct(*POSITION) > F.struct(*[F.col(f"_s_{c}") for c in POSITION]))
        )
        better.select(*incoming.columns).write.mode("overwrite").parquet(
            f"{self.path}/labels/v={version}"
        )

    def read(self, version: int) -> DataFrame:
        comments = self._deltas("comments", COMMENTS_SCHEMA, version)
        labels = self._best_labels(self._deltas("labels", LABELS_SCHEMA, version))
        return comments.join(labels, "id", "left").select(
            "id",
            "keywords",
            F.col("sentiment").alias("external_sentiment"),
            "labelled_at",
        )
