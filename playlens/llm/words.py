"""Word splitting and fingerprints over whole Arrow columns, in numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Fingerprints are polynomial sums modulo
2**64 over random byte values, so the value of any range follows from two
prefix sums, whatever its length: one pass gives every word and every window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SEPARATORS = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 16

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False

#: Bytes of letters: ASCII ones, and all of multi-byte characters.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True

_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any range of bits can serve as a hash."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=8)
def _powers(base: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``base`` and of its inverse modulo 2**64, ``2**bits`` of each."""
    tables = []
    for b in (base, pow(base, -1, 1 << 64)):
        t = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            t[1 << k : 2 << k] = t[: 1 << k] * np.uint64(pow(b, 1 << k, 1 << 64))
        tables.append(t)
    return tables[0], tables[1]


def _range_sums(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """``sum(values[s + i] * base**i)`` modulo 2**64 for every range ``[s, e)``."""
    up, down = _powers(base, max(10, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


class Words:
    """The words of a few documents: byte ranges, fingerprints, and each document's first word.

    ``first`` has one entry more than there are documents, so the words of
    document ``d`` are ``first[d]:first[d + 1]``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False, inside: np.ndarray = _IS_WORD):
        self.data, self.offsets = data, offsets
        inside = inside[data]
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        gap = ~inside
        begins, stops = inside.copy(), inside.copy()
        begins[1:] &= gap[:-1] | edge[1:-1]
        stops[:-1] &= gap[1:] | edge[1:-1]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, offsets)
        self.hashes = mix(_range_sums((_LOWER_VALUES if lower else _VALUES)[data], self.starts, self.ends, _BYTE_BASE))

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of ``size`` words inside one document, and the first word of each."""
        n = len(self.hashes)
        if n < size:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        at = np.arange(n - size + 1)
        counts = np.diff(self.first)
        left = np.repeat(self.first[1:], counts)[: n - size + 1] - at
        at = at[left >= size]
        return mix(_range_sums(self.hashes, at, at + size, _WORD_BASE)), at

    def sequences(self) -> np.ndarray:
        """One fingerprint for each document's whole word sequence."""
        return mix(_range_sums(self.hashes, self.first[:-1], self.first[1:], _WORD_BASE))


def split_column(
    texts: pa.Array, lower: bool = False, inside: np.ndarray = _IS_WORD, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, Words]]:
    """Split a string column into ``(first row, Words)`` slices of whole documents; a null counts as empty.

    ``inside`` flags the bytes that words are made of: all but white space, unless given.
    A slice ends at the first document that takes it past ``slice_bytes``, which keeps the
    working arrays small however many rows a batch has.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, bytes_ = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(bytes_, np.uint8) if bytes_ is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + slice_bytes, side="right"))
        stop = min(max(stop - 1, row + 1), row + SLICE_ROWS, len(texts))
        low, high = int(offsets[row]), int(offsets[stop])
        yield row, Words(data[low:high], offsets[row : stop + 1] - low, lower, inside)
        row = stop


def join_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each document's kept words, joined by one space."""
    begins, lengths = words.starts[kept], (words.ends - words.starts)[kept]
    doc = np.searchsorted(words.first, np.flatnonzero(kept), side="right") - 1
    space = np.zeros(len(doc), np.int64)
    space[:-1] = doc[1:] == doc[:-1]
    after = np.cumsum(lengths + space)
    before = after - lengths - space
    source = np.arange(after[-1] if len(after) else 0) - np.repeat(before - begins, lengths + space)
    out = np.append(words.data, np.uint8(32))[source]
    out[(before + lengths)[space > 0]] = 32
    offsets = np.append(0, after)[np.searchsorted(doc, np.arange(len(words.first)))]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())
