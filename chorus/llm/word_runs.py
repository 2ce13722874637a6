"""Words of many texts at once, with their places, for counting in Arrow tasks.

``WordFinder`` takes the characters that end a word as a parameter. Like
``WordHasher``, it works on the raw bytes of an Arrow string column; texts
are taken in parts of a bounded number of bytes, so memory does not grow
with the number of rows in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from chorus.functions.shipping import ship_by_value
from chorus.llm.words import WordHasher, text_bytes

PART_BYTES = 1 << 22


def parts(batch: pa.RecordBatch, text: int, size: int = PART_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with up to ``size`` bytes in column ``text``, or one row that is longer."""
    ends = text_bytes(batch.column(text))[1][1:]
    row = 0
    while row < len(ends):
        limit = (ends[row - 1] if row else 0) + size
        stop = max(int(np.searchsorted(ends, limit, "right")), row + 1)
        yield batch.slice(row, stop - row)
        row = stop


def salts(names: pa.Array) -> np.ndarray:
    """A 64-bit number for each row, equal for equal names."""
    coded = names.dictionary_encode()
    known = [int.from_bytes(blake2b(str(x).encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
    return np.array(known or [0], np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


class Found:
    """Words of some texts: ``hashes``, the ``text`` that holds each, and their byte places ``start`` to ``end`` in ``data``.

    In ``data`` the letters A-Z are lower case and tabs are spaces.
    """

    def __init__(self, hashes: np.ndarray, text: np.ndarray, start: np.ndarray, end: np.ndarray, data: bytes):
        self.hashes, self.text, self.start, self.end, self.data = hashes, text, start, end, data


class WordFinder:
    """Finds runs of bytes that are not in ``gaps``, which has to hold the ASCII white space."""

    def __init__(self, gaps: bytes):
        self.hasher = WordHasher(fold_case=True)
        self.hasher.space[list(gaps)] = True
        self.hasher.values[self.hasher.space] = 0
        self.plain = np.arange(256, dtype=np.uint8)
        self.plain[65:91] += 32
        self.plain[9] = 32

    def __call__(self, texts: pa.Array) -> Found:
        raw, offsets = text_bytes(texts)
        hashes, at = self.hasher(raw, offsets)
        if not len(hashes):
            none = np.zeros(0, np.int64)
            return Found(hashes, none, none, none, b"")
        inside = ~self.hasher.space[raw]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        filled = offsets[:-1] < offsets[1:]
        begins[offsets[:-1][filled]] = inside[offsets[:-1][filled]]
        ends[offsets[1:][filled] - 1] = inside[offsets[1:][filled] - 1]
        text = np.repeat(np.arange(len(at) - 1), np.diff(at))
        return Found(hashes, text, np.flatnonzero(begins), np.flatnonzero(ends) + 1, self.plain[raw].tobytes())


ship_by_value(__name__)
