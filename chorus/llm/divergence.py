"""How much the sources of a language differ in their words, and which words set each one apart.

Every source gets a smoothed share for every term that its language keeps.
The gap between two sources is summed over all terms, though most terms
lie in few sources. So the gap of a pair begins as if no source had any
term, and is then corrected:

* for the terms that one source has, by a histogram of its shares;
* for the terms that both have, by a prefix tree. A term's row lists the
  sources that have it, in one order for all, with their shares. Equal rows
  are merged and counted, rows that begin alike share a path, and each node
  corrects the pairs with its ancestors once, for all terms below it.

All numbers are integers, so the sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.functions.sizing import bounded_broadcast
from chorus.llm.word_runs import WordFinder, parts, salts
from chorus.llm.words import mix
from chorus.session import cut_lineage

NOT_IN_TERMS = bytes([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
WHOLE = 1_000_000_000  # shares are parts of this number
CELLS = 1 << 20


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the number of texts ``docs`` that hold it.

    A term is a run of letters a-z and characters beyond ASCII, with A-Z as
    lower case. Each task adds up before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = WordFinder(NOT_IN_TERMS)
        for batch in batches:
            for part in parts(batch, 0):
                words = finder(part.column(0))
                if not len(words.hashes):
                    continue
                group = mix(salts(part.column(1)) + np.uint64(1)) ^ salts(part.column(2))
                keys = words.hashes ^ group[words.text]
                order = np.argsort(keys, kind="stable")
                keys, text = keys[order], words.text[order]
                fresh = np.concatenate([[True], keys[1:] != keys[:-1]])
                in_text = fresh | np.concatenate([[True], text[1:] != text[:-1]])
                at = np.flatnonzero(fresh)
                one = order[at]
                terms = [words.data[a:b] for a, b in zip(words.start[one].tolist(), words.end[one].tolist())]
                of = pa.array(words.text[one])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(1).take(of),
                        part.column(2).take(of),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.array(np.diff(np.append(at, len(keys)))),
                        pa.array(np.add.reduceat(in_text, at, dtype=np.int64)),
                    ],
                    ["lang", "source", "term", "n", "docs"],
                )

    found = docs.select("text", "lang", "source").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times among ``total``, as an integer; null without terms."""
    exact = F.lit(WHOLE).cast("decimal(10,0)") * (n + 1).cast("decimal(19,0)")
    return F.when(terms > 0, 1 + F.call_function("div", exact, (total + terms).cast("decimal(19,0)")))


def gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _gap(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


class PairTree:
    """Corrections for the terms that two sources share, summed for all pairs of one language."""

    def __init__(self):
        self.sums: dict[tuple[int, int], int] = {}

    def insert(self, lengths: np.ndarray, place: np.ndarray, p: np.ndarray, zero: np.ndarray, times: np.ndarray) -> None:
        """Rows in sorted order, each ``times`` terms: their sources' places, shares and shares of a missing term."""
        rows, depth = len(lengths), int(lengths.max(initial=0))
        filled = np.arange(depth) < lengths[:, None]
        table = np.zeros((3, rows, depth), np.int64)
        for column, values in zip(table, (place, p, zero)):
            column[filled] = values
        # A row shares the nodes of the row before it up to the first difference.
        shared = np.zeros((rows, depth), bool)
        same = (table[:2, 1:] == table[:2, :-1]).all(axis=0) & filled[1:] & filled[:-1]
        shared[1:] = np.logical_and.accumulate(same, axis=1)
        size = int(place.max(initial=0)) + 1
        pairs = np.zeros(size * size, np.int64)
        for d in range(1, depth):
            first = np.flatnonzero(~shared[:, d])
            below = np.add.reduceat(times, first)
            real = filled[first, d]
            node, below = first[real], below[real][:, None]
            (s, p_s, zero_s), (t, p_t, zero_t) = table[:, node, :d], table[:, node, d, None]
            for a, b, x, y, x0, y0 in ((s, t, p_s, p_t, zero_s, zero_t), (t, s, p_t, p_s, zero_t, zero_s)):
                # What both shares give, less what the two histograms gave for them.
                more = _gap(x, y) - _gap(x, y0) - _gap(x0, y) + _gap(x0, y0)
                np.add.at(pairs, a * size + b, more * below)
        for at in np.flatnonzero(pairs):
            key = divmod(int(at), size)
            self.sums[key] = self.sums.get(key, 0) + int(pairs[at])


def shared_terms(rows: DataFrame) -> DataFrame:
    """``lang``, places ``s`` and ``t``, and the ``value`` that terms of both add to their gap.

    ``rows`` has ``lang`` and a term's ``row``: ``place``, ``p`` and ``zero``
    of each source that has it.
    """

    def correct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang, tree = None, PairTree()

        def sums() -> pa.RecordBatch:
            found = [(lang, s, t, value) for (s, t), value in tree.sums.items()]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*found)], ["lang", "s", "t", "value"])

        for batch in batches:
            langs = batch.column(0).to_pylist()
            lengths = np.diff(batch.column(1).offsets.to_numpy())
            start = 0
            while start < len(langs):
                stop = start + 1
                widest = lengths[start]
                while stop < len(langs) and langs[stop] == langs[start] and max(widest, lengths[stop]) * (stop + 1 - start) <= CELLS:
                    widest = max(widest, lengths[stop])
                    stop += 1
                if langs[start] != lang:
                    if tree.sums:
                        yield sums()
                    lang, tree = langs[start], PairTree()
                part = batch.slice(start, stop - start)
                columns = [x.to_numpy(zero_copy_only=False) for x in part.column(1).flatten().flatten()]
                tree.insert(lengths[start:stop], *columns, part.column(2).to_numpy())
                start = stop
        if tree.sums:
            yield sums()

    merged = rows.filter(F.size("row") > 1).groupBy("lang", "row").agg(F.count("*").alias("times"))
    return merged.sortWithinPartitions("lang", "row").mapInArrow(correct, "lang string, s long, t long, value long")


def source_divergence(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Per ``lang`` and ``source``: every other source by its gap, and the terms that the source has more of than its language.

    ``part`` is ``pair`` or ``term``, ``item`` the other source or the term,
    ``value`` the gap (p - q)² / q of the shares, rounded down for each term,
    and ``rank`` counts from the largest; ties go to the smaller item in byte
    order. A language keeps the terms of at least ``min_docs`` of its
    documents; ``top_terms`` of them are listed for each source. Null texts,
    languages and sources count as empty ones, a source without terms is
    compared too, repeated rows count each time, and an empty table gives no
    rows. The result has a row for each pair of sources of a language, so
    sources have to be few enough for that.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = (
        term_counts(docs)
        .groupBy("lang", "term")
        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("held"))
        .filter(F.col("docs") >= min_docs)
    )
    terms = cut_lineage(spark, terms.select("lang", "term", "n", "held"), "terms")

    per_lang = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    totals = terms.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(per_lang, "lang", "left").na.fill(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("total"), "source")) - 1
    groups = groups.withColumns({"place": place, "zero": share(F.lit(0), F.col("total"), F.col("terms"))})
    groups = cut_lineage(spark, groups, "sources")

    known = groups.groupBy("lang", "terms", "lang_total").agg(
        F.map_from_entries(F.collect_list(F.struct("source", F.struct("place", "total", "zero")))).alias("known")
    )
    in_row = lambda x: F.struct(
        F.col("known")[x["source"]]["place"].alias("place"),
        share(x["n"], F.col("known")[x["source"]]["total"], F.col("terms")).alias("p"),
        F.col("known")[x["source"]]["zero"].alias("zero"),
        x["source"].alias("source"),
    )
    rows = terms.join(bounded_broadcast(known, 1_000), "lang").select(
        "lang", "term", share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("q"), F.array_sort(F.transform("held", in_row)).alias("row")
    )
    rows = cut_lineage(spark, rows, "term-rows")

    one = groups.select("lang", F.col("place").alias("s"), F.col("zero").alias("zero_s"), "terms")
    other = groups.select("lang", F.col("place").alias("t"), F.col("zero").alias("zero_t"))
    pairs = one.join(other, "lang").filter("s <> t")
    exact = lambda n, value: n.cast("decimal(19,0)") * value.cast("decimal(19,0)")
    base = pairs.select("lang", "s", "t", F.coalesce(exact(F.col("terms"), gap(F.col("zero_s"), F.col("zero_t"))), F.lit(0)).alias("value"))
    histogram = rows.select("lang", F.inline("row")).groupBy("lang", F.col("place").alias("s"), "p").agg(F.count("*").alias("times"))
    p, zero_s, zero_t, times = (F.col(c) for c in ("p", "zero_s", "zero_t", "times"))
    alone = histogram.join(pairs, ["lang", "s"]).select(
        "lang",
        F.inline(
            F.array(
                F.struct("s", "t", exact(times, gap(p, zero_t) - gap(zero_s, zero_t)).alias("value")),
                F.struct(F.col("t").alias("s"), F.col("s").alias("t"), exact(times, gap(zero_t, p) - gap(zero_t, zero_s)).alias("value")),
            )
        ),
    )
    both = shared_terms(rows.select("lang", F.transform("row", lambda x: F.struct(x["place"], x["p"], x["zero"])).alias("row")))
    summed = base.unionByName(alone).unionByName(both).groupBy("lang", "s", "t").agg(F.sum("value").cast("long").alias("value"))
    named = lambda at, name: groups.select("lang", F.col("place").alias(at), F.col("source").alias(name))
    pair = summed.join(named("s", "source"), ["lang", "s"]).join(named("t", "item"), ["lang", "t"])
    pair = pair.select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    term = rows.select("lang", "term", "q", F.inline("row")).filter("p > q")
    term = term.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), gap(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda part: part.withColumn("rank", rank)
    return ranked(pair).unionByName(ranked(term).filter(F.col("rank") <= top_terms))


ship_by_value(__name__)
