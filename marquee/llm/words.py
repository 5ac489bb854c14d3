"""Words and word windows of a text as 64-bit hashes, computed with numpy.

A text is UTF-8 bytes; its words are the runs of bytes between ASCII white
space.  Equal words, and equal runs of words, have equal hashes in every
process and run.
"""

from __future__ import annotations

import numpy as np

_RANDOM = np.random.RandomState(20240101)
_BYTE = _RANDOM.randint(0, 2**63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True

_IN_WORD = 0x9E3779B97F4A7C15
_IN_TEXT = 0xD1342543DE82EF95
_OUT_OF_WORD, _OUT_OF_TEXT = pow(_IN_WORD, -1, 2**64), pow(_IN_TEXT, -1, 2**64)
#: Bytes hashed at once; longer texts are hashed piece by piece, cut at white space.
BLOCK = 1 << 18


_TABLES: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; short tables are kept for the next text."""
    table = _TABLES.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n <= 2 * BLOCK:
            _TABLES[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash_block(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Polynomials in the words' bytes, read off one running sum over the text."""
    gap = np.ones(len(data) + 2, bool)
    gap[1:-1] = _GAP[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(table[data] * powers(_IN_WORD, len(data)), out=sums[1:])
    start, end = edges[::2], edges[1::2]
    return mix((sums[end] - sums[start]) * powers(_OUT_OF_WORD, len(data) + 1)[start])


def blocks(text: bytes):
    """Pieces of about BLOCK bytes that end at white space (or at the end of a longer word)."""
    start = 0
    while len(text) - start > BLOCK:
        end = start + BLOCK
        while end < len(text) and not _GAP[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:] if start else text


def word_hashes(text: bytes | None, fold_case: bool = False) -> np.ndarray:
    """One hash per word; fold_case reads A-Z as a-z."""
    table = _FOLDED if fold_case else _BYTE
    parts = [_hash_block(np.frombuffer(b, np.uint8), table) for b in blocks(text or b"")]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def word_edges(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which words start and end."""
    gap = np.ones(len(text) + 2, bool)
    gap[1:-1] = _GAP[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    return edges[::2], edges[1::2]


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)


class Windows:
    """Hashes of runs of consecutive words, of any length, from one prefix sum."""

    def __init__(self, words: np.ndarray):
        self.n = len(words)
        self._sums = np.zeros(self.n + 1, np.uint64)
        np.cumsum(words * powers(_IN_TEXT, self.n), out=self._sums[1:])
        self._undo = powers(_OUT_OF_TEXT, self.n + 1)

    def runs(self, size: int) -> np.ndarray:
        """The hash of every run of `size` words, by first word."""
        if self.n < size:
            return np.empty(0, np.uint64)
        return mix((self._sums[size:] - self._sums[:-size]) * self._undo[:self.n - size + 1])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of the words start <= i < end, for arrays of starts and ends."""
        return mix((self._sums[end] - self._sums[start]) * self._undo[start] + (end - start).astype(np.uint64))
