"""Word and shingle hashes of whole Arrow batches, computed with NumPy.

Texts are UTF-8.  A word is a run of bytes other than ASCII white space, and
A-Z count as a-z.  Every word gets a 64-bit hash from one pass over the bytes
(differences of a running polynomial sum), so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; longer texts are cut between words.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_FOLDED = _BYTE.copy()
_BYTE_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_SHINGLE = np.random.default_rng(2).integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, CHUNK_BYTES + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), CHUNK_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the SplitMix64 finalizer)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class Words(NamedTuple):
    """Words of several texts in order; text ``i`` owns ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray  # of the texts in data

    def text(self, a: int, b: int) -> str:
        """The words ``a:b`` as written, with what lies between them."""
        return self.data[self.starts[a]:self.ends[b - 1]].tobytes().decode("utf-8") if b > a else ""


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string (UTF-8) or binary column and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, fold_case: bool = True, breaks: bytes = b"") -> Words:
    """Words of every text in ``column``, with their hashes.

    ``breaks`` names further single-byte characters that end a word.
    """
    data, offsets = text_bytes(column)
    space = _SPACE
    if breaks:
        space = _SPACE.copy()
        space[list(breaks)] = True
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = ~space[data]
    cut = offsets[1:-1]
    start = inside[1:-1] & ~inside[:-2]
    end = inside[1:-1] & ~inside[2:]
    cut = cut[(cut > 0) & (cut < len(data))]
    start[cut] = inside[cut + 1]
    end[cut - 1] = inside[cut]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    table = _BYTE_FOLDED if fold_case else _BYTE
    a = 0
    while a < len(starts):
        b = max(a + 1, int(np.searchsorted(ends, starts[a] + CHUNK_BYTES, side="right")))
        base, n = starts[a], int(ends[b - 1] - starts[a])
        powers, inverse = (_POWERS, _INVERSE) if n <= CHUNK_BYTES else (_powers(_BASE, n + 1), _powers(pow(_BASE, -1, 1 << 64), n + 1))
        total = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(table[data[base:base + n]] * powers[:n], out=total[1:])
        s, e = starts[a:b] - base, ends[a:b] - base
        hashes[a:b] = mix((total[e] - total[s]) * inverse[s] + (e - s).astype(np.uint64))
        a = b
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's ``size``-word shingles.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words has none.
    """
    h, first = words.hashes, words.first
    n = len(h) - size + 1
    if n > 0:
        total = h[:n] * _SHINGLE[0]
        for k in range(1, size):
            total += h[k:k + n] * _SHINGLE[k]
        total = mix(total)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            s = np.sort(total[a:b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            out.append(mix((h[a:b] * _SHINGLE[:b - a]).sum(dtype=np.uint64, keepdims=True) + np.uint64(b - a)))
        else:
            out.append(h[:0])
    return out


def small_batches(batches: Iterator[pa.RecordBatch], *columns: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that the named text columns hold about ``limit`` bytes in each.

    A single longer text stays whole, in a batch of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = sum(np.diff(text_bytes(batch.column(c))[1]) for c in columns)
        total, a = np.cumsum(size), 0
        while a < batch.num_rows:
            before = total[a - 1] if a else 0
            b = max(a + 1, int(np.searchsorted(total, before + limit, side="right")))
            yield batch.slice(a, b - a)
            a = b
