"""Encode whole texts with a public tokenizer's vocabulary, word by word.

The word patterns of byte-level and word-end BPE vocabularies always end
a word before a space that a visible character follows. A text can
therefore be cut at every such place, and its ids are its pieces' ids in
order. Natural text repeats most of its words, so each distinct piece of
a task is encoded once, in batches of about equal size, and looked up
afterwards. Texts of any length are worked this way without truncation.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice

import numpy as np

from chorus.functions.shipping import ship_by_value

BATCH_CHARS = 500_000
BATCH_PIECES = 2_000
KEPT_CHARS = 6_000_000
# The word pattern of byte-level BPE vocabularies of 50,257 ids.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Ids of all pieces in a row, and each piece's offsets into them.
Encode = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


def vocabulary_text(path: str) -> str:
    """A vocabulary file's content, read once where the job starts and sent with its tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _in_row(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
    return np.fromiter(chain.from_iterable(ids), np.uint32, offsets[-1]), offsets


def _by_piece(row, n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.array(row.ids, np.uint32), np.searchsorted(np.array(row.word_ids, np.int64), np.arange(n + 1))


def _letter_tokenizer(vocabulary: str):
    """A lower-casing tokenizer without its word pattern, which costs most of its time.

    A piece of letters only is one word, so it needs no pattern.
    """
    from tokenizers import Tokenizer

    spec = json.loads(vocabulary)
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    if [x["type"] for x in steps] != ["Split", "ByteLevel"] or steps[0]["behavior"] != "Removed" or "Lowercase" not in str(spec["normalizer"]):
        return None
    spec["pre_tokenizer"] = steps[1]
    return Tokenizer.from_str(json.dumps(spec))


def json_encoder(vocabulary: str) -> Encode:
    """Encode with a ``tokenizers`` JSON vocabulary, adding no special tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special = [re.escape(x.content) for x in tokenizer.get_added_tokens_decoder().values()]
    has_special = re.compile("|".join(special or ["(?!)"])).search

    letters = _letter_tokenizer(vocabulary)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if letters and all(map(str.isalpha, words := [x.strip(" ") for x in pieces])):
            if all(map(str.isascii, words)):
                return _in_row([[t.id for t in letters.model.tokenize(x.lower())] for x in words])
            return _by_piece(letters.encode(words, is_pretokenized=True, add_special_tokens=False), len(pieces))
        if any(map(has_special, pieces)):  # special tokens belong to no word, so each piece goes alone
            return _in_row([x.ids for x in tokenizer.encode_batch(pieces, add_special_tokens=False)])
        return _by_piece(tokenizer.encode(pieces, is_pretokenized=True, add_special_tokens=False), len(pieces))

    return encode


def byte_level_encoder(vocabulary: str) -> Encode:
    """As ``json_encoder``, several times faster, for byte-level BPE whose ids follow its merges.

    A vocabulary of another kind is left to ``json_encoder``.
    """
    spec = json.loads(vocabulary)
    ids, merges = spec["model"]["vocab"], spec["model"].get("merges", [])
    pairs = [x.split(" ") if isinstance(x, str) else x for x in merges]
    ranks = [ids.get(a + b, -1) for a, b in pairs]
    plain = spec["pre_tokenizer"] == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
    if not plain or spec["normalizer"] or ranks != list(range(256, 256 + len(ranks))):
        return json_encoder(vocabulary)
    import tiktoken

    # Visible Latin-1 bytes stand for themselves, the others for the characters from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {x["content"]: x["id"] for x in spec["added_tokens"]}
    encoding = tiktoken.Encoding(
        "from_json",
        pat_str=BYTE_LEVEL_WORDS,
        mergeable_ranks={bytes(byte_of[c] for c in x): i for x, i in ids.items() if x not in special},
        special_tokens=special,
    )
    has_special = re.compile("|".join(map(re.escape, special)) or "(?!)").search

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if any(map(has_special, pieces)):
            return _in_row([encoding.encode(x, allowed_special="all") for x in pieces])
        return _in_row(list(map(encoding.encode_ordinary, pieces)))

    return encode


def long_pieces(text: str, size: int = 500_000) -> list[str]:
    """``text`` in pieces of at least ``size`` characters, for encoders that are fast on long texts."""
    pieces, a, cut = [], 0, re.compile(r" (?=\S)")
    while len(text) - a > size and (m := cut.search(text, a + size)):
        pieces.append(text[a : m.start()])
        a = m.start()
    return [*pieces, text[a:]] if text else []


def id_counts(ids: np.ndarray, offsets: np.ndarray) -> list[int]:
    return np.diff(offsets).tolist()


def id_bytes(ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    """Each piece's ids as unsigned little-endian 32-bit numbers."""
    raw, at = ids.astype("<u4").tobytes(), (offsets * 4).tolist()
    return [raw[a:b] for a, b in zip(at, at[1:])]


class PieceEncoder:
    """For each text, the values of its pieces in order; distinct pieces are encoded once.

    ``values`` turns encoded pieces into what is kept of them. Pieces
    after a text's first begin with a space, which is left out of the
    keys. What is kept is dropped when it exceeds ``KEPT_CHARS``
    characters, so memory stays bounded.
    """

    def __init__(self, encode: Encode, values: Callable[[np.ndarray, np.ndarray], list]):
        self.encode, self.values = encode, values
        self.wide_gap = re.compile(r" (?!\S)").search
        self.split = re.compile(r" (?=\S)").split
        self.kept: dict[str, object] = {}
        self.chars = 0

    def __call__(self, texts: Iterable[str | None]) -> Iterator[Iterator]:
        group, size = [], 0
        for text in texts:
            text = text or ""
            group.append(self.split(text) if self.wide_gap(text) else text.split(" ") if text else [])
            size += len(text)
            if size >= BATCH_CHARS:
                yield from self._of(group)
                group, size = [], 0
        yield from self._of(group)

    def _encoded(self, pieces: list[str]) -> Iterator:
        for i in range(0, len(pieces), BATCH_PIECES):
            yield from self.values(*self.encode(pieces[i : i + BATCH_PIECES]))

    def _of(self, group: list[list[str]]) -> Iterator[Iterator]:
        if self.chars > KEPT_CHARS:
            self.kept, self.chars = {}, 0
        firsts = self._encoded([x[0] for x in group if x])
        new = set().union(*(islice(x, 1, None) for x in group)) - self.kept.keys()
        plain = {x for x in new if x.isascii() and x.isalpha()}
        other = {x for x in new if x.isalpha()} - plain
        for alike in (plain, other, new - plain - other):  # each kind has a fastest way
            pieces = list(alike)
            self.kept.update(zip(pieces, self._encoded([f" {x}" for x in pieces])))
        self.chars += sum(map(len, new))
        for pieces in group:
            first = [next(firsts)] if pieces else []
            yield chain(first, map(self.kept.__getitem__, islice(pieces, 1, None)))


ship_by_value(__name__)
