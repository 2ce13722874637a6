"""Pack tokenised documents into training sequences of one length with little padding.

Documents are encoded once and cut into full sequences and one rest
each. A histogram of the rests' lengths is all that the packing plan
needs: a cutting-stock program over it says how many sequences hold
which lengths. Pieces are then ranked within their length class, and a
piece's rank says which sequence it goes to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.llm.cutting_stock import plan
from chorus.llm.tokenizing import byte_level_encoder, long_pieces, vocabulary_text
from chorus.session import cut_lineage

CLASSES = 128
ROWS_PER_RANKING = 100_000
SENT_BYTES = 8_000_000

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ids followed by ``end_id``, cut every ``length`` ids.

    One row for each piece: ``doc_id``, ``start``, ``length``,
    ``doc_tokens`` and ``ids`` (unsigned little-endian 32-bit numbers). A
    null or empty text is the end id alone.
    """
    vocabulary, end = vocabulary_text(tokenizer_file), np.array([end_id], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        to_ids = byte_level_encoder(vocabulary)
        for batch in batches:
            rows, size = [], 0
            for doc, source in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = to_ids(long_pieces(source.as_py() or ""))[0].astype("<u4").tobytes() + end
                n = len(ids) // 4
                for a in range(0, n, length):
                    rows.append((doc, a, min(length, n - a), n, ids[4 * a : 4 * (a + length)]))
                size += len(ids)
                if size > SENT_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select(F.col(key).cast("long"), text).mapInArrow(encode, PIECES)


def _ranked(pieces: DataFrame, order: list[str]) -> DataFrame:
    """``pieces`` with ``rank``, from 0 on within each ``width``, longest first or as ``order`` says.

    Each width is ranked in many parts at once; a part starts after the
    rows of the parts before it.
    """
    parts = max(1, pieces.count() // ROWS_PER_RANKING)
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = dealt.groupBy("width", "part").count()
    before = Window.partitionBy("width").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("width", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("from"))
    own = F.row_number().over(Window.partitionBy("width", "part").orderBy(*order)) - 1
    return dealt.withColumn("own", own).join(starts, ["width", "part"]).withColumn("rank", F.col("from") + F.col("own")).drop("own", "from", "part")


def pack(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies in its sequence.

    ``pieces`` has ``doc_id``, ``start`` and ``length`` (1 to ``length``);
    other columns stay, but are best left out when large. Each row gets
    exactly one place, and a sequence's pieces follow each other without
    gaps from offset 0. Rows that are equal in all three columns are
    interchangeable. No rows give no rows.
    """
    spark, unit = pieces.sparkSession, -(-length // CLASSES)
    room = length // unit
    classed = pieces.withColumn("width", F.least(F.ceil(F.col("length") / unit), F.lit(room)).cast("int"))
    counts = np.zeros(room, np.int64)
    for row in classed.groupBy("width").count().collect():  # at most CLASSES rows
        counts[row["width"] - 1] = row["count"]
    taken, first, places = np.zeros(room, np.int64), 0, []
    for uses, pattern in plan(counts, room) if counts.any() else []:
        for i in np.flatnonzero(pattern):
            each = int(pattern[i])
            places.append((int(i) + 1, int(taken[i]), int(taken[i]) + uses * each, each, first))
            taken[i] += uses * each
        first += uses
    to = spark.createDataFrame(places, "width int, low long, high long, each long, first long")  # some rows for each width
    ranked = _ranked(classed, ["doc_id", "start", "length"])
    placed = ranked.join(F.broadcast(to), (ranked["width"] == to["width"]) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high")))
    placed = placed.withColumn("sequence_id", F.col("first") + F.expr("(rank - low) div each"))
    before = Window.partitionBy("sequence_id").orderBy("rank", ranked["width"]).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long")
    return placed.withColumn("offset", offset).select(*pieces.columns, "sequence_id", "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The stored token pieces of ``docs``, and where each piece lies.

    Pieces have a ``piece_id``; the layout holds all their columns but
    ``ids``, with ``ids_crc32`` to check stored ids by.
    """
    pieces = token_pieces(docs, tokenizer_file, length, end_id, key, text).withColumn("piece_id", F.monotonically_increasing_id())
    pieces = cut_lineage(docs.sparkSession, pieces, "token-pieces")
    slim = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pieces, pack(cut_lineage(docs.sparkSession, slim, "piece-lengths"), length)


def sequences(pieces: DataFrame, layout: DataFrame) -> DataFrame:
    """One row for each sequence: ``sequence_id`` and its ``ids`` in order, without padding."""
    parts = layout.select("piece_id", "sequence_id", "offset").join(pieces.select("piece_id", "ids"), "piece_id")
    ordered = parts.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda a, x: F.concat(a, x["ids"]))
    return ordered.select("sequence_id", joined.alias("ids"))


ship_by_value(__name__)
