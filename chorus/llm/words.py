"""Words of a text: the pattern for SQL functions and fast hashes for Arrow tasks.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. All six are single bytes in
UTF-8, so ``WordHasher`` finds words in the raw bytes of an Arrow string
column without decoding any text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from chorus.functions.shipping import ship_by_value

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close values end far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and its rows' offsets into them; a null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


class WordHasher:
    """64-bit hashes of the words of many texts at once.

    A word's hash is a polynomial over its bytes, taken modulo 2**64 and
    scrambled. Bytes are worked in blocks that end between words, so the
    memory used does not grow with a text's length.
    """

    def __init__(self, fold_case: bool, block: int = 1 << 20):
        rng = np.random.default_rng(20)
        self.values = rng.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        if fold_case:
            self.values[65:91] = self.values[97:123]
        self.space = np.zeros(256, bool)
        self.space[[32, 9, 10, 11, 12, 13]] = True
        self.values[self.space] = 0
        self.block = block
        self.powers = self.inverses = np.ones(1, np.uint64)
        self._grow(block)

    def _grow(self, n: int) -> None:
        base = 0x9E3779B97F4A7C15
        for name, b in (("powers", base), ("inverses", pow(base, -1, 1 << 64))):
            steps = np.full(n, b, np.uint64)
            steps[0] = 1
            setattr(self, name, np.multiply.accumulate(steps))

    def __call__(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and each text's offsets into them."""
        found, starts_found, a = [], [], 0
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        while a < len(raw):
            b = self._cut(raw, firsts, a)
            part = raw[a:b]
            gap = self.space[part]
            start = ~gap
            start[1:] &= gap[:-1]
            inner = firsts[np.searchsorted(firsts, a) : np.searchsorted(firsts, b)] - a
            start[inner] = ~gap[inner]
            starts = np.flatnonzero(start)
            if len(starts):
                sums = np.add.reduceat(self.values[part] * self.powers[: b - a], starts)
                found.append(mix(sums * self.inverses[starts]))
                starts_found.append(starts + a)
            a = b
        if not found:
            return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
        return np.concatenate(found), np.searchsorted(np.concatenate(starts_found), offsets)

    def _cut(self, raw: np.ndarray, firsts: np.ndarray, a: int) -> int:
        """The end of the block from ``a`` on: a place where a word or a text begins."""
        size = self.block
        while True:
            b = a + size
            if b >= len(raw):
                b = len(raw)
                break
            gaps = np.flatnonzero(self.space[raw[a:b]])
            k = np.searchsorted(firsts, b, "right") - 1
            b = max(a + gaps[-1] + 1 if len(gaps) else 0, firsts[k] if k >= 0 else 0)
            if b > a:
                break
            size *= 2
        if b - a > len(self.powers):
            self._grow(b - a)
        return int(b)


def shingles(words: np.ndarray, at: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within one text, and each text's offsets into them.

    A text of fewer than ``k`` words, but at least one, gives its whole
    sequence as one run.
    """
    counts = np.diff(at)
    n = len(words)
    odd = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]
    weights = [odd[i % 4] + np.uint64(2 * (i // 4)) for i in range(k)]
    runs = np.zeros(n, np.uint64)
    for i in range(min(k, n)):
        runs[: n - i] += words[i:] * weights[i]
    keep = np.ones(n, bool)
    for i in range(1, k):  # a run may not begin in a text's last k - 1 words
        keep[(at[1:] - i)[counts >= i]] = False
    for t in np.flatnonzero((counts > 0) & (counts < k)):
        a, c = at[t], counts[t]
        keep[a] = True
        with np.errstate(over="ignore"):
            runs[a] = (words[a : a + c] * np.array(weights[:c])).sum(dtype=np.uint64) + np.uint64(c)
    return mix(runs[keep]), np.concatenate([[0], np.cumsum(keep)])[at]


ship_by_value(__name__)
