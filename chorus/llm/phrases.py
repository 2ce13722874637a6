"""Phrases whose words occur together more often than apart, per language.

A phrase is a run of two to four words within a piece of text between
stops. Counting every run exactly would keep one counter for each of them,
though almost all occur once. So the texts are read twice:

1. Tasks hash the runs of their texts and deal the hashes over partitions.
   Each partition merges them into a Misra-Gries summary, whose capacity
   exceeds the partition's runs divided by the threshold. Such a summary
   undercounts by less than the threshold, so every frequent run survives.
2. Only the runs that survive are counted again, by their words, exactly.

What survived is sent to the second reading as a bit map of fixed size.
Runs that share a bit with a frequent one are counted too and then fall
below the threshold: more of them cost time, but change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.llm.word_runs import Found, WordFinder, parts, salts
from chorus.llm.words import mix
from chorus.session import cut_lineage

STOPS = b".,;:!?\n\x0b\x0c\r"
LONGEST = 4
PART_BYTES = 1 << 21
SPARE = 2  # summaries hold so many times the least capacity: they undercount by less than half the threshold
LOW = np.uint64(0xFFFFFFFF)
STEP = np.uint64(0x9E3779B97F4A7C15)


class RunFinder:
    """Hashes of all runs of one to ``LONGEST`` words within a piece of text."""

    def __init__(self):
        self.find = WordFinder(STOPS + b" \t")
        self.stop = np.zeros(256, bool)
        self.stop[list(STOPS)] = True

    def __call__(self, part: pa.RecordBatch) -> tuple[Found, Iterator[tuple[np.ndarray, np.ndarray]]]:
        """The words of the texts in column 0 (languages in column 1), and for each length its runs' hashes and first words."""
        words = self.find(part.column(0))
        return words, self.levels(words, part.column(1)) if len(words.hashes) else iter(())

    def levels(self, words: Found, langs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        stops = np.cumsum(self.stop[np.frombuffer(words.data, np.uint8)], dtype=np.int32)
        broken = np.diff(stops[words.start]) + np.diff(words.text) > 0
        piece = np.concatenate([[0], np.cumsum(broken, dtype=np.int32)])
        single = words.hashes ^ salts(langs)[words.text]
        runs = mix(single)
        for length in range(1, LONGEST + 1):
            if length > 1:
                runs = mix(runs[:-1] * STEP + single[length - 1 :])
            whole = np.flatnonzero(piece[length - 1 :] == piece[: len(piece) - length + 1])
            yield runs[whole], whole
            if len(runs) < 2:
                break


def address(runs: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The partition of each run, and its key there."""
    return (runs >> np.uint64(32)) % np.uint64(partitions), runs & LOW


class Summary:
    """A Misra-Gries summary: counts of up to ``capacity`` keys, each too low by at most ``error``."""

    def __init__(self, capacity: int):
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.waiting, self.n_waiting = [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.n_waiting += len(keys)
        if self.n_waiting > max(self.capacity, 1 << 20):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting, self.n_waiting = [], 0
        self.keys, at = np.unique(keys, return_inverse=True)
        self.counts = np.zeros(len(self.keys), np.int64)
        np.add.at(self.counts, at, counts)
        if len(self.keys) > self.capacity:
            # Taking the largest count that has no room from all counts frees it and all smaller ones.
            lost = np.partition(self.counts, len(self.keys) - self.capacity - 1)[len(self.keys) - self.capacity - 1]
            stay = self.counts > lost
            self.keys, self.counts, self.error = self.keys[stay], self.counts[stay] - lost, self.error + int(lost)

    def at_least(self, threshold: int) -> np.ndarray:
        """All keys that may have occurred ``threshold`` times, and few others."""
        self.merge()
        return self.keys[self.counts + self.error >= threshold]


def frequent_runs(texts: DataFrame, threshold: int, partitions: int, filter_bytes: int) -> np.ndarray:
    """A bit map, one row for each partition, with the bits of all runs that occur ``threshold`` times."""
    bits = 1 << max(int(np.log2(filter_bytes * 8 / partitions)), 3)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = RunFinder()
        for batch in batches:
            for runs in (runs for part in parts(batch, 0, PART_BYTES) for runs, _ in finder(part)[1]):
                place, key = address(runs, partitions)
                found, counts = np.unique(place << np.uint64(32) | key, return_counts=True)
                edges = np.searchsorted(found, np.arange(partitions + 1, dtype=np.uint64) << np.uint64(32))
                keys, counts = (found & LOW).astype(np.uint32), counts.astype(np.uint32)
                for p in np.flatnonzero(np.diff(edges)):
                    a, b = edges[p], edges[p + 1]
                    mass = int(counts[a:b].sum(dtype=np.int64))
                    # A partition reads all masses before the first keys.
                    yield pa.RecordBatch.from_pylist(
                        [{"place": int(p), "mass": mass}, {"place": int(p), "keys": keys[a:b].tobytes(), "counts": counts[a:b].tobytes()}], DEALT
                    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, mass, summary = None, 0, None

        def bit_map() -> pa.RecordBatch:
            marked = np.zeros(bits, bool)
            marked[summary.at_least(threshold) % np.uint32(bits)] = True
            return pa.RecordBatch.from_pydict({"place": [place], "bits": [np.packbits(marked, bitorder="little").tobytes()]}, MARKED)

        for batch in batches:
            for p, m, keys, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if p != place:
                    if summary is not None:
                        yield bit_map()
                    place, mass, summary = p, 0, None
                if m is not None:
                    mass += m
                    continue
                summary = summary or Summary(SPARE * (mass // threshold + 1))
                summary.add(np.frombuffer(keys, np.uint32), np.frombuffer(counts, np.uint32).astype(np.int64))
        if summary is not None:
            yield bit_map()

    dealt = texts.mapInArrow(deal, "place int, mass long, keys binary, counts binary").repartition(partitions, "place")
    dealt = dealt.sortWithinPartitions("place", F.col("mass").isNull())
    marked = np.zeros((partitions, bits // 8), np.uint8)
    for row in dealt.mapInArrow(summarise, "place int, bits binary").collect():
        marked[row.place] = np.frombuffer(row.bits, np.uint8)
    return marked


def phrase_counts(docs: DataFrame, threshold: int = 30, partitions: int | None = None, filter_bytes: int = 1 << 24) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every run of one to four words that occurs at least ``threshold`` times.

    Words are as in ``collocations``. The row with an empty phrase counts
    all words of the language. ``partitions`` (default: the session's
    shuffle partitions) share the memory of the summaries, and
    ``filter_bytes`` is the size of the bit map that every task gets; a byte
    for each frequent run is plenty.
    """
    spark = docs.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    marked = spark.sparkContext.broadcast(frequent_runs(texts, threshold, partitions, filter_bytes))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, bit_map = RunFinder(), marked.value
        bits = np.uint64(bit_map.shape[1] * 8)
        for batch in batches:
            for part in parts(batch, 0, PART_BYTES):
                words, levels = finder(part)
                langs = part.column(1).to_pylist()
                total = np.bincount(words.text, minlength=len(langs))
                rows = [(lang, "", int(n)) for lang, n in zip(langs, total) if n]
                tight = np.concatenate([[0], np.cumsum(words.start[1:] - words.end[:-1] > 1)])
                for length, (runs, first) in enumerate(levels, 1):
                    place, key = address(runs, len(bit_map))
                    key %= bits
                    passed = np.flatnonzero(bit_map[place, key >> np.uint64(3)] >> (key & np.uint64(7)).astype(np.uint8) & 1)
                    _, one, n = np.unique(runs[passed], return_index=True, return_counts=True)
                    a = first[passed[one]]
                    b = a + length - 1
                    for text, i, j, spaced, times in zip(words.text[a].tolist(), a.tolist(), b.tolist(), (tight[a] < tight[b]).tolist(), n.tolist()):
                        if spaced:
                            phrase = b" ".join(words.data[words.start[k] : words.end[k]] for k in range(i, j + 1))
                        else:
                            phrase = words.data[words.start[i] : words.end[j]]
                        rows.append((langs[text], phrase.decode(), times))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["lang", "phrase", "n"])

    found = texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return found.filter((F.col("n") >= threshold) | (F.col("phrase") == ""))


def _exact(n: Column | str) -> Column:
    """A count as a decimal, whose products don't overflow."""
    return (F.col(n) if isinstance(n, str) else n).cast("decimal(19,0)")


def _words(phrase: str, first: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, length), " ")


def collocations(docs: DataFrame, threshold: int = 30, top: int = 2_000, partitions: int | None = None, filter_bytes: int = 1 << 24) -> DataFrame:
    """The ``top`` phrases of every ``lang`` whose parts occur together rather than apart.

    A-Z count as lower case. Pieces of text end at ``.,;:!?`` and line
    breaks, words at spaces and tabs. A phrase that occurs ``a`` times is cut
    in two where its parts, with ``l`` and ``r`` occurrences, hold together
    least; its score is 2,000,000 * a / (l + r), rounded down. A phrase that
    lies within a longer one in at least 80% of its occurrences is left out.
    Ties go to the phrase with more occurrences, then to the smaller one in
    byte order. ``n`` is the number of words of the language. A null text is
    empty, a null language is ``und``; repeated rows count each time, and an
    empty table gives no rows.
    """
    counts = cut_lineage(docs.sparkSession, phrase_counts(docs, threshold, partitions, filter_bytes), "phrase-counts")
    size = F.size(F.split("phrase", " "))
    long = counts.filter(F.instr("phrase", " ") > 0).select("lang", "phrase", F.col("n").alias("a"), size.alias("size"))

    inner = F.expr("flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), i -> struct(i, k))))")
    within = long.filter("size > 2").select("lang", "phrase", "a", F.explode(inner).alias("at"))
    within = within.groupBy("lang", _words("phrase", F.col("at.i"), F.col("at.k")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = 100 * _exact(F.coalesce("longer", F.lit(0))) >= 80 * _exact("a")

    def part(name: str, phrase: str) -> DataFrame:
        return counts.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(name))

    cuts = (
        long.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
        .withColumns({"left": _words("phrase", F.lit(1), F.col("k")), "right": _words("phrase", F.col("k") + 1, F.col("size") - F.col("k"))})
        .join(part("l", "left"), ["lang", "left"])
        .join(part("r", "right"), ["lang", "right"])
        .withColumns({"together": 2_000_000 * _exact("a"), "apart": _exact("l") + _exact("r")})
        .withColumn("score", F.expr("together div apart"))
    )
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = weakest.join(within, ["lang", "phrase"], "left").filter(~covered).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter(F.col("phrase") == "").select("lang", "n")
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


DEALT = pa.schema([("place", pa.int32()), ("mass", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])
MARKED = pa.schema([("place", pa.int32()), ("bits", pa.binary())])

ship_by_value(__name__)
