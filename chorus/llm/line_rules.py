"""Rules that reject low-quality documents, among them lines that a host repeats across documents.

Each text is measured alone (words, symbols, repeated lines and word
runs). Then its lines are normalised and hashed, and every line's
distinct documents are counted per host. A line of some length found in
more than a few of a host's documents is boilerplate, however many the
host has; a short one can recur by chance, so it also has to be in a
share of them. Boilerplate is removed from all of them but one, and a
document that loses most of its words that way is depleted and rejected.
Exact copies of a text count as one document. All steps are SQL
functions, grouping and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.sizing import bounded_broadcast
from chorus.llm.columns import free_names
from chorus.llm.words import SPACE, WORD
from chorus.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
LETTERS = r"\p{L}[^\x20\x09-\x0D]*"  # a word with a letter; rows of numbers are alike by chance
SYMBOLS = "#*$%&|<>"
RUN = 8


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def word_list(text: Column) -> Column:
    """The words of a text in order; none for a null or blank text."""
    inner = F.btrim(text, F.lit(BLANKS))
    return F.when(F.length(inner) > 0, F.split(inner, SPACE)).otherwise(F.array().cast("array<string>"))


def _covered(runs: Column) -> Column:
    """How many words lie in runs whose hash occurs more than once in ``runs``."""

    def repeated(pairs: Column) -> Column:
        twin = lambda p, k: F.get(pairs, k)["h"].eqNullSafe(p["h"])
        return F.filter(pairs, lambda p, k: twin(p, k - 1) | twin(p, k + 1))

    pairs = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    places = F.array_sort(F.transform(bind(pairs, repeated), lambda p: p["i"]))
    start = F.struct(F.lit(0).alias("words"), F.lit(-RUN).alias("last"))
    step = lambda a, i: F.struct((a["words"] + F.least(F.lit(RUN), i - a["last"])).alias("words"), i.alias("last"))
    return F.aggregate(places, start, step, lambda a: a["words"])


def repeat_words(words: Column) -> Column:
    """Words that lie in runs of eight words found twice or more in the same text, first ones included."""
    runs = bind(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - (RUN - 1)), lambda i: F.xxhash64(F.slice(h, i, RUN))),
    )
    unless_distinct = lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _covered(h)).otherwise(0)
    return F.when(F.size(words) > RUN, bind(runs, unless_distinct)).otherwise(0)


def text_measures(text: Column, in_words: str) -> dict[str, Column]:
    """Measures of one text, by name; a null or blank text has 0 of each. ``in_words`` names those made from its words."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    of_words = bind(word_list(text), lambda w: F.struct(F.size(w).alias("n"), repeat_words(w).alias("repeated")))
    return {
        in_words: of_words,
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
    }


def line_key(line: Column) -> Column:
    """Equal for lines that differ only in case, digits and blanks at word borders."""
    plain = F.regexp_replace(F.btrim(F.lower(line), F.lit(BLANKS)), SPACE, " ")
    return F.xxhash64(F.regexp_replace(plain, r"\d+", "0"))


def common_lines(lines: DataFrame, hosts: DataFrame, max_docs: int, max_share: float, long_line: int) -> DataFrame:
    """Lines that too many of a host's distinct texts hold, with the text that keeps them.

    ``max_share`` holds for lines of less than ``long_line`` words only.
    ``lines`` has one row for each ``host``, ``line`` and ``doc``. Counts
    are summed before they are shuffled, so a line on every page of a
    large host costs no task more than another.
    """
    counts = lines.groupBy("host", "line").agg(F.count("*").alias("n"), F.min("doc").alias("keeper"), F.max("length").alias("length"))
    counts = counts.filter(F.col("n") > max_docs)
    limits = hosts.select(F.col("host").alias("of"), (F.col("docs") * max_share).alias("most"))
    over = counts.join(limits, F.col("host").eqNullSafe(F.col("of"))).filter((F.col("length") >= long_line) | (F.col("n") > F.col("most")))
    return over.select("host", "line", "keeper")


def apply_rules(
    docs: DataFrame,
    host: str = "source",
    text: str = "text",
    min_words: int = 20,
    max_repeat_share: float = 0.3,
    max_line_docs: int = 10,
    max_line_share: float = 0.001,
    long_line: int = 8,
    min_left_share: float = 0.2,
) -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``left_text``, ``n_left_words`` and ``kept``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_share`` of them in repeated runs. A line is above the
    limits when more than ``max_line_docs`` distinct texts of its host hold
    it and, if it has less than ``long_line`` words with letters, more than
    ``max_line_share`` of them; one text keeps it.
    ``left_text`` is the text without the lines that it loses, the others
    in order, and ``n_left_words`` are the words in them. ``kept`` is false
    for a failed document and for one left with less than
    ``min_left_share`` of its words. A null host is a host of its own.
    Null and empty texts fail. Equal rows get equal results. Columns that
    already have the new names are replaced, all others are kept.
    """
    names = free_names(docs, "in_words", "in_text", "of_host", "of_doc", "removed", "removed_lines")
    in_words, in_text, of_host, of_doc, removed_words, removed_lines = names
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = cut_lineage(
        docs.sparkSession,
        docs.select(F.col(host).alias("host"), F.xxhash64(whole).alias("doc"), F.posexplode(F.split(whole, "\n")).alias("at", "line"))
        .filter(F.col("line").rlike(WORD))
        .groupBy("host", "doc", "at", line_key(F.col("line")).alias("line"))
        .agg(F.max(F.regexp_count("line", F.lit(WORD))).alias("words"), F.max(F.regexp_count("line", F.lit(LETTERS))).alias("length"))
        .groupBy("host", "doc", "line")
        .agg(F.sum("words").alias("words"), F.max("length").alias("length")),
        "text-lines",
    )
    hosts = lines.groupBy("host").agg(F.approx_count_distinct("doc", 0.02).alias("docs"))
    over = bounded_broadcast(cut_lineage(docs.sparkSession, common_lines(lines, hosts, max_line_docs, max_line_share, long_line), "common-lines"))
    same = (F.col("l.host").eqNullSafe(F.col("o.host"))) & (F.col("l.line") == F.col("o.line")) & (F.col("l.doc") != F.col("o.keeper"))
    removed = (
        lines.alias("l")
        .join(over.alias("o"), same)
        .groupBy(F.col("l.host").alias(of_host), F.col("l.doc").alias(of_doc))
        .agg(F.sum("words").alias(removed_words), F.collect_set("l.line").alias(removed_lines))
    )
    measured = docs.withColumns(text_measures(F.col(text), in_words) | {in_text: F.xxhash64(whole)})
    n, repeated = F.col(in_words)["n"], F.col(in_words)["repeated"]
    left = F.col("n_words") - F.coalesce(removed_words, F.lit(0))
    stays = lambda line: ~line.rlike(WORD) | ~F.array_contains(removed_lines, line_key(line))
    left_lines = F.array_join(F.filter(F.split(F.col(text), "\n"), stays), "\n")
    return (
        measured.withColumns({"n_words": n.cast("long"), "n_repeat_words": repeated.cast("long")})
        .join(removed, F.col(host).eqNullSafe(F.col(of_host)) & (F.col(in_text) == F.col(of_doc)), "left")
        .withColumns({"n_left_words": left, "left_text": F.when(F.col(removed_lines).isNull(), F.col(text)).otherwise(left_lines)})
        .withColumn("base_failed", (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_left_words") >= min_left_share * F.col("n_words")))
        .drop(*names)
    )
