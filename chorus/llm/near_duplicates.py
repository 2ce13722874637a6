"""Join documents whose word shingles are similar, by parity sketches.

A document's distinct shingles are dealt by hash to the parts of a wide
bit sketch in which every shingle flips one bit, so the bits in which two
sketches differ are at most as many as the shingles that only one of the
documents has. Similar documents differ in so few shingles that some
parts must be equal. Documents of about equal size are joined on equal
parts (a part's bits are held as the XOR of its shingles' hashes), and
every pair so found is verified on its texts.

Every document is joined by one part more than it may differ in, those
that the fewest documents have first and empty parts last. Both documents
rank equal parts alike, so a similar pair always has one of these parts in
common, while a passage that many documents share hardly ever joins them.

Copies with equal shingles are one node throughout. Each node is first
compared with the smallest node that it shares a part with. Then turns
follow. In each, a few nodes of every part's largest component are pivots,
chosen by a hash that changes from turn to turn, and the nodes outside that
component are compared with those pivots whose sketches are close to their
own. So a group of similar documents soon is one component, at the cost of a
few pairs for each node. At last all nodes that share a part, have close
sketches and are still in different components are compared with each other,
so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.llm.components import components
from chorus.llm.words import WordHasher, mix, shingles, text_bytes
from chorus.session import cut_lineage

SENT_ROWS = 500
COMPARED_TOGETHER = 500
TURNS = 2
PIVOTS = 4


class Sketcher:
    """Shingle sets of texts and their sketches, for links at ``percent`` similarity or more."""

    def __init__(self, words: int, percent: int):
        self.words, self.percent = words, percent
        self.hasher = WordHasher(fold_case=True)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The distinct shingles of each text, as sorted hashes; none for a text without words."""
        for i in range(0, len(texts), SENT_ROWS):
            words, at = self.hasher(*text_bytes(texts.slice(i, SENT_ROWS)))
            runs, at = shingles(words, at, self.words)
            for a, b in zip(at, at[1:]):
                yield np.unique(runs[a:b])

    @staticmethod
    def node(own: np.ndarray) -> int:
        """One number for a set: equal sets have equal numbers."""
        both = np.array([np.bitwise_xor.reduce(own), own.sum(dtype=np.uint64) + np.uint64(len(own))], np.uint64)
        return int((mix(both)[:1] + mix(both[1:]) * np.uint64(3)).view(np.int64)[0])

    def differ(self, n: int) -> int:
        """The most shingles in which a set of ``n`` can differ from a similar one."""
        return n * (100 - self.percent) // self.percent

    def bands(self, n: int) -> list[int]:
        """Sizes from 2**b to 2**(b+1) are band b; a set also joins the next band if a similar set can be there."""
        band = n.bit_length() - 1
        return [band, band + 1] if n * 100 // self.percent >= 2 << band else [band]

    def keys(self, own: np.ndarray, band: int) -> np.ndarray:
        """Keys of the parts that a set sends to a band: all filled ones, and empty ones if these are too few."""
        parts = 2 + 7 * (self.differ((2 << band) - 1) + 1) // 5
        part = ((own >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        counts = np.bincount(part, minlength=parts)
        filled = np.flatnonzero(counts)
        bits = np.zeros(parts, np.uint64)
        bits[filled] = np.bitwise_xor.reduceat(mix(own[order]), (np.cumsum(counts) - counts)[filled])
        keys = mix(bits + np.arange(parts, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(band << 56))
        return keys[np.lexsort((keys, counts == 0))[: max(len(filled), self.differ(len(own)) + 1)]]

    @staticmethod
    def small_sketch(own: np.ndarray, band: int) -> np.ndarray:
        """A parity sketch of two to four bits for each shingle, at least 64, as 64-bit numbers."""
        size = max(64, 4 << band)
        odd = np.flatnonzero(np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1)
        bits = np.zeros(size, np.uint8)
        bits[odd] = 1
        return np.packbits(bits).view(np.int64)


def sketched(docs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """A row for each document and band: ``doc_id``, ``n``, ``node``, ``band``, ``keys`` and ``sketch``.

    The first row of a document has ``first`` set. A node's keys are sent
    once by each task. A document without shingles has no node.
    """
    schema = "doc_id long, n long, node long, first boolean, band int, keys array<long>, sketch array<long>"
    types = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            rows = []
            for doc, own in zip(batch.column(0).to_pylist(), sketcher.sets(batch.column(1))):
                node = sketcher.node(own) if len(own) else None
                known = node is None or node in sent
                for i, band in enumerate([-1] if known else sketcher.bands(len(own))):
                    keys, sketch = (None, None) if known else (sketcher.keys(own, band).view(np.int64), sketcher.small_sketch(own, band))
                    rows.append((doc, len(own), node, i == 0, band, keys, sketch))
                if not known:
                    sent.add(node)
                if len(rows) >= SENT_ROWS:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    names = ["doc_id", "n", "node", "first", "band", "keys", "sketch"]
    return docs.mapInArrow(run, schema)


def verified(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Those of ``pairs`` (nodes ``a`` and ``b``) whose shingle sets are similar.

    Each ``b`` is compared where its ``a`` is; an ``a`` with many partners
    is sent to several tasks, each for some of them. ``nodes`` says which
    document holds a node's text.
    """
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).cast("int").alias("shares"))
    share = F.pmod(F.xxhash64("b"), F.col("shares")).cast("int")
    partners = pairs.join(many, "a").select("a", F.col("b").alias("node"), share.alias("share"))
    own = many.select("a", F.col("a").alias("node"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
    places = nodes.join(partners.union(own), "node")
    texts = docs.join(places, docs["doc_id"].eqNullSafe(places["of_doc"])).select("a", "share", "node", "text")
    grouped = texts.repartition("a", "share").sortWithinPartitions("a", "share", F.col("node") != F.col("a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, pivot = None, None
        for batch in batches:
            a, shares, b = (batch.column(i).to_pylist() for i in range(3))
            linked = []
            for i, own in enumerate(sketcher.sets(batch.column(3))):
                if not len(own) or sketcher.node(own) != b[i]:
                    continue  # another text under the same id
                if b[i] == a[i]:
                    group, pivot = (a[i], shares[i]), own
                elif group == (a[i], shares[i]):
                    both = len(np.intersect1d(pivot, own, assume_unique=True))
                    if 100 * both >= sketcher.percent * (len(pivot) + len(own) - both):
                        linked.append((a[i], b[i]))
            if linked:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*linked)], ["a", "b"])

    return grouped.mapInArrow(compare, "a long, b long").distinct()


def _distance(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ: never more than the shingles in which their sets do."""
    bits = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(bits, F.lit(0), lambda total, x: total + x)


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two documents are linked when their sets of ``words``-word shingles
    share at least ``percent`` of a hundred of their union. Upper and
    lower case A to Z are alike. A shorter text is one shingle; a text
    without words, or null, has none and is linked with nothing.
    ``component_id`` is the smallest id reachable by links. Repeated rows
    are linked like any copies.
    """
    spark, sketcher = docs.sparkSession, Sketcher(words, percent)
    docs = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    stored = cut_lineage(spark, sketched(docs, sketcher), "sketches")
    rows = stored.filter("first").select("doc_id", "n", "node")

    shared = cut_lineage(spark, _rarest_parts(stored, sketcher), "shared-parts")
    nodes = rows.join(shared.select("node").distinct(), "node", "left_semi").groupBy("node").agg(F.min("doc_id").alias("of_doc"))
    nodes = cut_lineage(spark, nodes, "nodes")

    nearest_low = shared.groupBy(F.col("node").alias("b")).agg(F.min("low").alias("a")).filter(F.col("a") != F.col("b"))
    tested = cut_lineage(spark, nearest_low.select("a", "b"), "pairs")
    links = cut_lineage(spark, verified(docs, nodes, tested, sketcher), "links")
    found = components(links)
    turn = 0
    while turn is not None:
        near = _near_pivots(stored, shared, found, sketcher, turn) if turn < TURNS else _unlinked_pairs(stored, shared, found, sketcher)
        pairs = cut_lineage(spark, near.join(tested, ["a", "b"], "left_anti"), "pairs")
        new = None if pairs.isEmpty() else cut_lineage(spark, verified(docs, nodes, pairs, sketcher), "links")
        last = turn == TURNS
        turn = None if last else turn + 1
        if new is None or new.isEmpty():
            turn = None if last else TURNS  # what is left is compared at once
        if new is not None:
            tested, links = tested.union(pairs), links.union(new)
            found = components(links) if not new.isEmpty() else found

    labelled = rows.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = labelled.filter(F.col("node").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def _rarest_parts(stored: DataFrame, sketcher: Sketcher) -> DataFrame:
    """``node``, ``key`` and the key's smallest node, ``low``, for the parts by which nodes are joined.

    A node needs one part more than it may differ in. Parts that no other
    node has come first, so only shared parts are ranked, and the most
    frequent of them are what it can spare.
    """
    needed = F.floor(F.col("n") * (100 - sketcher.percent) / sketcher.percent).cast("int") + 1
    sent = stored.filter(F.col("keys").isNotNull()).select("node", "band", (F.size("keys") - needed).alias("spare"), F.explode("keys").alias("key"))
    same = Window.partitionBy("key")
    ends = {"low": F.min("node").over(same), "high": F.max("node").over(same)}
    shared = sent.withColumns(ends | {"nodes": F.count("*").over(same)}).filter(F.col("low") != F.col("high")).drop("low", "high").distinct()
    commonest = Window.partitionBy("node", "band").orderBy(F.desc("nodes"), F.desc("key"))
    joined = shared.withColumn("nth", F.row_number().over(commonest)).filter(F.col("nth") > F.col("spare")).select("node", "key")
    return joined.withColumns(ends).filter(F.col("low") != F.col("high")).drop("high")


def _open_parts(stored: DataFrame, shared: DataFrame, found: DataFrame) -> DataFrame:
    """The nodes of all parts that nodes of different components share, with their sketches."""
    same = Window.partitionBy("key")
    placed = shared.select("key", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = placed.withColumns({"low": F.min("component").over(same), "high": F.max("component").over(same)})
    mixed = mixed.filter(F.col("low") != F.col("high")).select("key", "node", "component").distinct()
    sketches = stored.filter(F.col("sketch").isNotNull()).groupBy("node", "band").agg(F.first("sketch").alias("sketch"), F.first("n").alias("n"))
    return cut_lineage(stored.sparkSession, mixed.join(sketches, "node"), "open-parts")


def _may_link(sketcher: Sketcher) -> Column:
    """Whether rows ``a`` and ``b`` share a part, are in different components, and may be similar by their sketches."""
    larger, smaller = F.greatest("a.n", "b.n"), F.least("a.n", "b.n")
    return (
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.band") == F.col("b.band"))
        & (F.col("a.component") != F.col("b.component"))
        & (smaller * 100 >= larger * sketcher.percent)
        & (_distance(F.col("a.sketch"), F.col("b.sketch")) * (100 + sketcher.percent) <= (larger + smaller) * (100 - sketcher.percent))
    )


def _near_pivots(stored: DataFrame, shared: DataFrame, found: DataFrame, sketcher: Sketcher, turn: int) -> DataFrame:
    """Nodes with the pivots that they may be similar to: some nodes of each part's largest component."""
    rows = _open_parts(stored, shared, found)
    sizes = rows.groupBy("key", "band", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("key", "band").agg(F.max(F.struct("size", "component")).alias("most")).select("key", "band", "most.component")
    order = Window.partitionBy("key", "band").orderBy(F.xxhash64("node", F.lit(turn)))
    pivots = rows.join(largest, ["key", "band", "component"]).withColumn("nth", F.row_number().over(order)).filter(F.col("nth") <= PIVOTS)
    near = rows.alias("b").join(pivots.alias("a"), _may_link(sketcher)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    return near.distinct()


def _unlinked_pairs(stored: DataFrame, shared: DataFrame, found: DataFrame, sketcher: Sketcher) -> DataFrame:
    """Pairs of nodes that share a part, are in different components, and may be similar by their sketches."""
    rows = _open_parts(stored, shared, found)
    a, b = rows.alias("a"), rows.alias("b")
    return a.join(b, _may_link(sketcher) & (F.col("a.node") < F.col("b.node"))).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


ship_by_value(__name__)
