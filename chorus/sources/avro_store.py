"""Store comment and keyword records as Avro datasets under declared schemas."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chorus.schemas import COMMENT_FIELDS, COMMENT_RECORD, KEYWORD_RECORD


def _record(name: str, fields: list[tuple[str, object]]) -> str:
    """The declared Avro schema of a stored record: its log position and id, then nullable ``fields``."""
    place = [{"name": n, "type": t} for n, t in (("log_partition", "int"), ("log_offset", "long"), ("id", "long"))]
    rest = [{"name": n, "type": ["null", t], "default": None} for n, t in fields]
    return json.dumps({"type": "record", "name": name, "namespace": "chorus", "fields": place + rest})


COMMENT_AVRO_SCHEMA = _record("Comment", [(name, "string") for name in COMMENT_FIELDS])
KEYWORD_AVRO_SCHEMA = _record("Keywords", [("keywords", {"type": "array", "items": ["string", "null"]})])

# The short name needs the Avro module registered; the class name works
# wherever the module's classes are on the class path.
AVRO_FORMATS = ["avro", "org.apache.spark.sql.avro.AvroFileFormat"]


def _missing_source(e: Exception) -> bool:
    text = str(e)
    return "DATA_SOURCE_NOT_FOUND" in text or "Failed to find data source" in text


def _with_format(use):
    """``use`` called with the first format name that this session knows."""
    for i, fmt in enumerate(AVRO_FORMATS):
        try:
            return use(fmt)
        except Exception as e:
            if i + 1 == len(AVRO_FORMATS) or not _missing_source(e):
                raise


def write_comments(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write comment records as Avro under the declared schema."""
    rows = df.select(COMMENT_RECORD.names)
    _with_format(lambda fmt: rows.write.mode(mode).format(fmt).option("avroSchema", COMMENT_AVRO_SCHEMA).save(path))


def write_keywords(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write keyword records as Avro under the declared schema."""
    rows = df.select(KEYWORD_RECORD.names)
    _with_format(lambda fmt: rows.write.mode(mode).format(fmt).option("avroSchema", KEYWORD_AVRO_SCHEMA).save(path))


def _load(reader, path: str, avro_schema: str, schema: StructType) -> DataFrame:
    def load(fmt: str) -> DataFrame:
        df = reader.format(fmt).option("avroSchema", avro_schema).schema(schema).load(path)
        df.schema  # resolves the source now
        return df

    return _with_format(load)


def read_comments(spark: SparkSession, path: str) -> DataFrame:
    """Read stored comment records back with the declared schema."""
    return _load(spark.read, path, COMMENT_AVRO_SCHEMA, COMMENT_RECORD)


def read_comment_stream(spark: SparkSession, path: str) -> DataFrame:
    """Follow stored comment records as a stream."""
    return _load(spark.readStream, path, COMMENT_AVRO_SCHEMA, COMMENT_RECORD)


def read_keyword_stream(spark: SparkSession, path: str) -> DataFrame:
    """Follow stored keyword records as a stream."""
    return _load(spark.readStream, path, KEYWORD_AVRO_SCHEMA, KEYWORD_RECORD)
