"""Words of whole texts as 64-bit hashes, computed on Arrow's own buffers.

A word is a maximal run of bytes of one class. UTF-8 keeps every byte of a character beyond
ASCII at 0x80 or above, so a class of bytes describes the words of any text whose separators
are ASCII characters. Each word gets a polynomial hash over a table of random 64-bit values;
two different words share one with a chance of about 2**-60, which the callers treat as never.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
BLANKS = bytes([0x20, *range(0x09, 0x0E)])

_RANDOM = np.random.Generator(np.random.PCG64(20_11))
_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def word_bytes(separators: bytes) -> np.ndarray:
    """The class of all bytes but the given ones."""
    return ~np.isin(np.arange(256), np.frombuffer(separators, np.uint8))


NOT_BLANK = word_bytes(BLANKS)
#: Letters, ASCII digits and every character beyond ASCII.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of several texts in order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can be used alone."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int, base: np.uint64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = {}


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """1, r, r**2, ... (or those of its inverse) modulo 2**64, at least ``n`` of them."""
    if len(_POWERS.get(inverse, ())) < n:
        _POWERS[inverse] = _powers(max(n, 2 * CHUNK_BYTES), _INVERSE if inverse else _BASE)
    return _POWERS[inverse]


def buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts together and where each begins (and the last ends); null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, where, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(where, np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about a megabyte of text; a longer text stays whole."""
    for batch in batches:
        _, at = buffers(batch.column(column))
        begin = 0
        while begin < len(batch):
            end = int(np.searchsorted(at, at[begin] + CHUNK_BYTES, "right")) - 1
            end = min(max(end, begin + 1), len(batch))
            yield batch.slice(begin, end - begin)
            begin = end


def words(texts: pa.Array, kind: np.ndarray, lower: bool = False) -> Words:
    """Hashes of all words of all texts; ``lower`` folds A-Z only."""
    data, at = buffers(texts)
    n = len(data)
    if not n:
        return Words(np.zeros(0, np.uint64), np.zeros(len(at), np.int64))
    values = _VALUES
    if lower:
        values = _VALUES.copy()
        values[65:91] = _VALUES[97:123]
    inside = kind[data]
    edge = np.zeros(n + 1, bool)
    edge[at] = True
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends[:-1] &= ~inside[1:] | edge[1:n]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values[data] * powers(n)[:n], out=total[1:])
    hashes = mix((total[ends] - total[begins]) * powers(n, True)[begins])
    return Words(hashes, np.searchsorted(begins, at))


def shingles(found: Words, size: int) -> Words:
    """Hashes of all runs of ``size`` words; a text of fewer words, but not none, is one run."""
    counts = np.diff(found.first)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    begins = np.arange(first[-1]) + np.repeat(found.first[:-1] - first[:-1], runs)
    length = np.repeat(np.minimum(counts, size), runs)
    total = np.zeros(len(begins), np.uint64)
    padded = np.concatenate([found.hashes, np.zeros(size, np.uint64)])
    for k in range(size):
        total = total * _BASE + np.where(k < length, padded[begins + k], np.uint64(k + 1))
    return Words(mix(total), first)


def byte_grams(texts: pa.Array, sizes: range) -> Words:
    """Hashes of all runs of ``sizes`` bytes inside each text."""
    data, at = buffers(texts)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(len(data) or 1)[: len(data)], out=total[1:])
    hashes, owner = [], []
    text = np.repeat(np.arange(len(texts)), np.diff(at))
    for size in sizes:
        begin = np.flatnonzero(np.arange(len(data)) + size <= at[text + 1])
        hashes.append(mix((total[begin + size] - total[begin]) * powers(len(data) or 1, True)[begin] + np.uint64(size)))
        owner.append(text[begin])
    hashes, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(owner, kind="stable")
    return Words(hashes[order], np.searchsorted(owner[order], np.arange(len(texts) + 1)))
