"""Words of many texts at once, as NumPy arrays.

A word is a run of bytes other than the ASCII white space 0x09-0x0D and 0x20 of
the UTF-8 text, which is the pattern ``[^\\x20\\x09-\\x0D]+`` on its characters.
Words get 64-bit hashes from polynomials over their bytes, and so do runs of
words, without a Python object per word. All hashes are the same in every
process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_STEP = 1 << 11
# Odd multipliers have inverses modulo 2**64, which lets a run's hash be cut out of running sums.
_BYTE_FACTOR, _WORD_FACTOR = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of unsigned 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, start: int, count: int) -> np.ndarray:
    """base**start ... base**(start+count-1) modulo 2**64."""
    small = np.empty(_STEP, np.uint64)
    small[0] = 1
    small[1:] = base % 2**64
    np.multiply.accumulate(small, out=small)
    steps = -(-count // _STEP)
    large = np.full(steps, pow(base, _STEP, 2**64), np.uint64)
    large[:1] = pow(base, start, 2**64)
    np.multiply.accumulate(large, out=large)
    return np.multiply.outer(large, small).ravel()[:count]


class RunHasher:
    """Hashes of any runs of a sequence of codes, from one running sum."""

    def __init__(self, codes: np.ndarray, factor: int = _WORD_FACTOR):
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers(factor, 0, len(codes)), out=self.sums[1:])
        self.inverse = _powers(pow(factor, -1, 2**64), 0, len(codes) + 1)

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


@dataclass
class Words:
    """Words of consecutive texts: text ``i`` has words ``first[i]:first[i+1]``."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offsets into ``data``
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    texts: np.ndarray  # byte offsets of the texts in ``data``

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return self.data[self.starts[i]:self.ends[i]].tobytes()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of the texts and the offsets where texts begin; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("") if texts.null_count else texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False, slice_bytes: int = 1 << 16) -> Words:
    """Words of the texts; ``lower`` takes A-Z as a-z. Null texts have none."""
    data, offsets = text_bytes(texts)
    if lower:
        data = data | (((data - np.uint8(65)) < 26).view(np.uint8) << 5)
    inside = (data != 32) & ((data - np.uint8(9)) > 4)
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    inner = offsets[1:-1]
    edge = inner[(inner > 0) & (inner < len(data))]
    begins[edge] |= inside[edge]
    stops[edge - 1] |= inside[edge - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes, i = np.empty(len(starts), np.uint64), 0
    while i < len(starts):  # in slices that fit the processor's cache, cut between words
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + slice_bytes, "right")))
        a, b = starts[i], ends[j - 1]
        hashes[i:j] = RunHasher(_BYTE_CODE[data[a:b]], _BYTE_FACTOR).runs(starts[i:j] - a, ends[i:j] - a)
        i = j
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words; a shorter text is one run."""
    words = split_words(texts, lower=True)
    hasher, sets = RunHasher(words.hashes), []
    at = np.arange(max(0, len(words.hashes) - size + 1))
    runs = hasher.runs(at, at + size)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            sets.append(hasher.runs(np.array([a]), np.array([b]))[:int(b > a)])
    return sets


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that a slice's texts hold about ``most_bytes``, or one longer text."""
    for batch in batches:
        ends = np.cumsum(np.diff(text_bytes(batch.column(column))[1]))
        i = 0
        while i < batch.num_rows:
            before = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(i, j - i)
            i = j
