"""Which languages a text is written in, and where it changes from one to another.

The script of a word, read from its first letter, leaves only the languages
that are written in it. Those get a score for the word from its letter
pairs and triples. The best way through all words of a text, where every
change of language costs a penalty, labels its spans (Viterbi). So a foreign
name stays within its span, and a quoted sentence gets one of its own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.shipping import ship_by_value
from chorus.llm.word_runs import parts

UNKNOWN = "und"
# Where the scripts begin, by code point. Neighbouring ranges of one script are joined.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "syriac"), (0x0750, "arabic"), (0x0780, "thaana"), (0x0900, "devanagari"),
    (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"),
    (0x0C00, "telugu"), (0x0C80, "kannada"), (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"),
    (0x0E80, "lao"), (0x0F00, "tibetan"), (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x13A0, "cherokee"), (0x1780, "khmer"), (0x1800, "mongolian"), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0x3130, "hangul"),
    (0x3190, "han"), (0xA000, "other"), (0xA640, "cyrillic"), (0xA720, "latin"), (0xAC00, "hangul"),
    (0xD800, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB1D, "hebrew"), (0xFB50, "arabic"),
    (0xFF00, "latin"), (0xFF66, "kana"), (0xFFA0, "hangul"), (0x10000, "other"), (0x20000, "han"),
]
STARTS = [start for start, _ in SCRIPTS]
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
MOST_PER_WORD = 8.0  # no word speaks louder against a language, so a few odd words don't change it
KNOWN_CELLS = 20_000_000


def script(letter: str) -> str:
    return SCRIPTS[bisect_right(STARTS, ord(letter)) - 1][1]


def grams(word: str) -> list[str]:
    """Letter pairs and triples of a word, its ends marked by blanks."""
    padded = f" {word} "
    return [padded[i : i + 2] for i in range(len(padded) - 1)] + [padded[i : i + 3] for i in range(len(padded) - 2)]


@dataclass
class LanguageModel:
    """``weights`` of each gram (row) in each of ``languages``, and which of them are written in a script."""

    languages: list[str]
    rows: dict[str, int]
    weights: np.ndarray
    written: dict[str, np.ndarray]


def fit_languages(docs: DataFrame, learn_from: Column | None = None, rows: int = 500, languages: int = 100, size: int = 5_000) -> LanguageModel:
    """A model of the ``size`` commonest grams of each language, from up to ``rows`` whole texts for each.

    ``docs`` has ``doc_id``, ``text`` and ``lang``. ``learn_from`` is a
    condition on its columns. If there are more than ``languages`` values of
    ``lang``, the commonest are learned. These three numbers bound what
    reaches the driver. Without labelled texts, the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                found.setdefault(lang, Counter()).update(WORDS.findall(text.lower()))
            for lang, words in found.items():
                counts = Counter()
                for word, n in words.items():
                    for gram in grams(word):
                        counts[gram] += n
                if counts:
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), pa.array(list(counts)), pa.array(list(counts.values()))], ["lang", "gram", "n"])

    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    common = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = labelled.select("doc_id", "lang").join(F.broadcast(common), "lang").withColumn("nth", nth).filter(F.col("nth") <= rows).select("doc_id", "lang")
    texts = labelled.select("doc_id", "text", "lang").join(F.broadcast(chosen.distinct()), ["doc_id", "lang"]).select("text", "lang")
    counts = texts.mapInArrow(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_size = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    found = counts.withColumn("nth", by_size).filter(F.col("nth") <= size).select("lang", "gram", "n").toPandas()

    names = sorted(found["lang"].unique())
    every = {gram: i for i, gram in enumerate(sorted(found["gram"].unique()))}
    table = np.zeros((len(every), len(names)))
    table[found["gram"].map(every).to_numpy(int), found["lang"].map({x: i for i, x in enumerate(names)}).to_numpy(int)] = found["n"]
    scripts = np.array([script(gram.strip()[:1] or " ") for gram in every])
    total = np.maximum(table.sum(axis=0), 1)
    written = {x: table[scripts == x].sum(axis=0) >= 0.01 * total for x in set(scripts.tolist())}
    return LanguageModel(names, every, np.log((table + 0.5) / total).astype(np.float32), {x: y for x, y in written.items() if y.any()})


class KnownWords(dict):
    """Numbers the words it is asked for, and scores them when ``table`` is called."""

    def __init__(self, model: LanguageModel):
        self.model, self.new = model, []
        self.scores, self.letters = np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number

    def score(self, word: str) -> np.ndarray:
        m = self.model
        found = [m.rows[gram] for gram in grams(word) if gram in m.rows]
        score = m.weights[found].sum(axis=0) if found else np.zeros(len(m.languages), np.float32)
        fits = m.written.get(script(word[0]))
        if fits is not None:
            score = np.where(fits, score, -np.inf)
        return np.maximum(score - score.max(), -MOST_PER_WORD)

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """For each word by number: how much worse each language is than the best one, and its letters."""
        if self.new:
            self.scores = np.concatenate([self.scores, np.array([self.score(word) for word in self.new], np.float32)])
            self.letters = np.concatenate([self.letters, np.fromiter(map(len, self.new), np.int64, len(self.new))])
            self.new = []
        return self.scores, self.letters


def best_paths(words: np.ndarray, at: np.ndarray, scores: np.ndarray, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """The language of each word, and each text's summed scores. Text ``i`` has ``words[at[i]:at[i + 1]]``, at least one.

    All texts take a step together, the longest ones first in order, so
    those that still have words are always at the front.
    """
    lengths = np.diff(at)
    order = np.argsort(-lengths, kind="stable")
    first, steps = at[:-1][order], int(lengths.max())
    active = np.searchsorted(-lengths[order], -np.arange(steps), "left")
    now = np.zeros((len(order), scores.shape[1]), np.float32)
    total = np.zeros_like(now)
    moves = []
    for step in range(steps):
        m = active[step]
        here, score = now[:m], scores[words[first[:m] + step]]
        came = here.argmax(axis=1)
        changed = here.max(axis=1) - np.float32(penalty)
        moves.append((came.astype(np.uint16), here < changed[:, None]))
        now[:m] = np.maximum(here, changed[:, None]) + score
        now[:m] -= now[:m].max(axis=1, keepdims=True)  # only differences count; small numbers stay exact
        total[:m] += score
    state, labels = now.argmax(axis=1), np.zeros(len(words), np.int64)
    for step in range(steps - 1, -1, -1):
        m = active[step]
        labels[first[:m] + step] = state[:m]
        came, changed = moves[step]
        state[:m] = np.where(changed[np.arange(m), state[:m]], came, state[:m])
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    return labels, total[back]


def with_languages(docs: DataFrame, model: LanguageModel, penalty: float = 10.0, text: str = "text") -> DataFrame:
    """``docs`` with ``language``: a struct of ``main``, ``score`` and ``spans``.

    ``main`` is the language with the most letters, and ``score`` (0 to 1) its
    share of them, times how clearly it beats all others over the whole text.
    ``spans`` (``start``, ``end``, ``lang``) cover the text in order, in
    characters. A text that is null or has no letter, and any text if the
    model knows no language, is ``und`` with score 0 and no span. A column
    ``language`` that is already there is replaced.
    """
    kind = "struct<main:string,score:double,spans:array<struct<start:int,end:int,lang:string>>>"

    def label(texts: list[str | None], known: KnownWords) -> list[dict]:
        nothing = {"main": UNKNOWN, "score": 0.0, "spans": []}
        found = [WORDS.findall(t.lower()) if t and model.languages else [] for t in texts]
        filled = [i for i, words in enumerate(found) if words]
        result = [nothing] * len(texts)
        if not filled:
            return result
        words = np.concatenate([np.fromiter(map(known.__getitem__, found[i]), np.int64, len(found[i])) for i in filled])
        at = np.concatenate([[0], np.cumsum([len(found[i]) for i in filled])])
        scores, letters = known.table()
        labels, total = best_paths(words, at, scores, penalty)
        k = len(model.languages)
        owner = np.repeat(np.arange(len(filled)), np.diff(at))
        shares = np.bincount(owner * k + labels, letters[words], len(filled) * k).reshape(-1, k)
        main, rows = shares.argmax(axis=1), np.arange(len(filled))
        own = total[rows, main]
        total[rows, main] = -np.inf
        lead = np.clip(own - total.max(axis=1), -30, 30) if k > 1 else np.full(len(filled), 30.0)
        score = shares[rows, main] / shares.sum(axis=1) / (1 + np.exp(-lead))
        changes = np.flatnonzero(np.diff(labels)) + 1
        for j, i in enumerate(filled):
            inner = changes[np.searchsorted(changes, at[j], "right") : np.searchsorted(changes, at[j + 1], "left")]
            edges, langs = [0], [model.languages[labels[at[j]]]]
            if len(inner):
                places = [m.start() for m in WORDS.finditer(texts[i])]
                edges += [places[x - at[j]] for x in inner]
                langs += [model.languages[labels[x]] for x in inner]
            spans = [{"start": a, "end": b, "lang": x} for a, b, x in zip(edges, [*edges[1:], len(texts[i])], langs)]
            result[i] = {"main": model.languages[main[j]], "score": float(score[j]), "spans": spans}
        return result

    @F.arrow_udf(kind)
    def languages(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = KnownWords(model)
        of = pa.struct([("main", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])))])
        for column in columns:
            rows = []
            for part in parts(pa.RecordBatch.from_arrays([column], ["text"]), 0):
                if len(known) * max(len(model.languages), 1) > KNOWN_CELLS:
                    known = KnownWords(model)
                rows += label(part.column(0).to_pylist(), known)
            yield pa.array(rows, of)

    return docs.withColumn("language", languages(F.col(text)))


ship_by_value(__name__)
