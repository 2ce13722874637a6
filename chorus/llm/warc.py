"""Write pages to WARC archives and read them back.

The same pages give the same files, whatever the cluster and its
failures. Pages are dealt to shards by ranges of their id, sorted, and
written as compressed records; a file is closed once its compressed size
reaches a limit. Headers, record ids and digests are made anew from the
page. Tasks write under temporary names. The manifest lists the files of
tasks that succeeded, and only those get their final names, so a lost
executor or a repeated task leaves no partial or double file.

Folders are opened through Arrow's file systems (local or mounted paths,
HDFS, S3 and others), so executors need only reach the folder itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.session import cut_lineage

SHARD_BYTES = 32_000_000
FILE_BYTES = 64_000_000
MARKS = 4
LEVEL = 4
MANIFEST = "shard int, file string, written_as string, records long, bytes long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _address(url: str) -> str:
    """``url`` with blanks, control characters and stray percent signs escaped; escapes that it has stay as they are."""
    url = re.sub(r"%(?![0-9A-Fa-f]{2})", "%25", url)
    return "".join(c if c > " " and c.isprintable() else "".join(f"%{b:02X}" for b in c.encode()) for c in url)


def _record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit has its payload's digest and length, but not the payload."""
    urn = lambda i: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{i} {digest}')}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {urn(page)}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        f"X-Page-Id: {page}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {_address(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: {urn(refers_to)}", f"X-Refers-To-Page-Id: {refers_to}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", LEVEL, mtime=0)


def _originals(pages: DataFrame, revisit_from: int) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` for pages whose payload an earlier page has."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    slim = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes")).filter(F.col("bytes") >= revisit_from)
    slim = cut_lineage(pages.sparkSession, slim.select("page_id", "digest"), "page-digests")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter(F.col("n") > 1).drop("n")
    return slim.distinct().join(first, "digest").select("page_id", "digest", "refers_to")


def _shards(pages: DataFrame) -> DataFrame:
    """``pages`` with ``shard``: neighbouring ranges of ids that together hold about ``SHARD_BYTES``.

    A hash of its id marks a page with a chance that grows with its size,
    so that about ``MARKS`` pages are marked in each shard, and every
    ``MARKS``-th of them begins a new one. The same pages always give the
    same shards, wherever their ids lie. The driver holds one number for
    ``SHARD_BYTES / MARKS`` of pages.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0)) + 500
    chance = F.shiftrightunsigned(F.xxhash64("page_id"), 11) / float(1 << 53)
    marked = pages.filter(F.col("page_id").isNotNull() & (chance < size * (MARKS / SHARD_BYTES))).select("page_id").distinct()
    starts = np.sort(marked.toPandas()["page_id"].to_numpy(np.int64))[MARKS - 1 :: MARKS]

    @F.arrow_udf("int")
    def shard(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(starts, ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False), "right")
        return pa.array(found, pa.int32())

    return pages.withColumn("shard", shard("page_id"))


def write_warc(pages: DataFrame, folder: str, revisit_from: int = 0, date: str = "2000-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) below ``folder``; return the manifest.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the
    one with the smallest id is a response and the others revisit it; if
    that id is repeated, its first record is the response. A null html is
    an empty payload, and a null url is left out of the record. ``folder``
    must be new. No pages give an empty manifest.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), "html")
    notes = _originals(pages, revisit_from).select(
        "page_id", F.col("digest").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to"
    )
    rows = _shards(pages.withColumn("refers_to", F.lit(None).cast("long")).withColumn("kind", F.lit(1)).unionByName(notes.withColumn("kind", F.lit(0))))
    # A page's notes come just before it, so its html is shuffled once and joined with nothing.
    rows = rows.select("shard", "page_id", "kind", "url", "html", "refers_to").repartition("shard").sortWithinPartitions("shard", "page_id", "kind", "url", "html")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = _place(folder)
        attempt, done = uuid.uuid4().hex, []
        shard, number, out, name, records, size = None, 0, None, "", 0, 0
        notes_of, notes, responses = None, {}, set()

        def close() -> None:
            nonlocal out
            if out is not None:
                out.close()
                done.append((shard, f"part-{shard:06d}-{number:04d}.warc.gz", name, records, size))
            out = None

        for batch in batches:
            for next_shard, page, kind, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if next_shard != shard:
                    close()
                    shard, number = next_shard, 0
                if kind == 0:
                    if notes_of != page:
                        notes_of, notes, responses = page, {}, set()
                    notes[url] = refers_to
                    continue
                payload = (html or "").encode()
                sha = hashlib.sha1(payload)
                original = notes.get(sha.hexdigest()) if notes_of == page else None
                if original == page and original not in responses:
                    responses.add(original)
                    original = None
                if out is None:
                    name, records, size = f"_temporary/{attempt}-{shard}-{number}", 0, 0
                    where.create_dir(f"{path}/_temporary", recursive=True)
                    out = where.open_output_stream(f"{path}/{name}")
                record = _record(page, url, payload, base64.b32encode(sha.digest()).decode(), original, date)
                out.write(record)
                records, size = records + 1, size + len(record)
                if size >= FILE_BYTES:
                    close()
                    number += 1
        close()
        if done:
            types = [pa.int32(), pa.string(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*done), types)], ["shard", "file", "written_as", "records", "bytes"])

    def commit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = _place(folder)
        for batch in batches:
            for name, written_as in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if where.get_file_info(f"{path}/{written_as}").type != fs.FileType.NotFound:  # else a lost task has renamed it
                    where.move(f"{path}/{written_as}", f"{path}/{name}")
            yield batch

    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/_written")
    spark.read.parquet(f"{folder}/_written").mapInArrow(commit, MANIFEST).write.parquet(f"{folder}/_manifest")
    return spark.read.parquet(f"{folder}/_manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of every record of an open archive."""
    with gzip.GzipFile(fileobj=stream) as f:
        while line := f.readline():
            if not line.strip():
                continue
            headers = {}
            while (line := f.readline()) not in (b"\r\n", b""):
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = f.read(int(headers["Content-Length"]))
            yield headers, block.partition(b"\r\n\r\n")[2]


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all files in the folder's manifest, with page ids, digests and payloads (null for revisits).

    A response's digest and length are computed from its payload, and
    reading fails if its header says otherwise.
    """
    files = spark.read.parquet(f"{folder}/_manifest").select("file")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, path = _place(folder)
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
        names = [x.split()[0] for x in RECORD.split(", ")]
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            rows, size = [], 0
            with where.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for h, payload in parse_records(stream):
                    kind, digest, length = h["WARC-Type"], h["WARC-Payload-Digest"].removeprefix("sha1:"), int(h["X-Payload-Length"])
                    if kind == "response" and (digest, length) != (base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)):
                        raise ValueError(f"{name}: the payload of {h['WARC-Record-ID']} does not match its header")
                    page = None if h["X-Page-Id"] == "None" else int(h["X-Page-Id"])
                    refers_to = int(h["X-Refers-To-Page-Id"]) if kind == "revisit" else None
                    rows.append((page, h.get("WARC-Target-URI"), length, digest, kind, refers_to, payload if kind == "response" else None))
                    size += len(payload)
                    if size > 4_000_000 or len(rows) >= 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return files.repartition(max(1, files.count()), "file").mapInArrow(read, RECORD)


ship_by_value(__name__)
