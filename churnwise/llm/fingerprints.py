"""Order MinHash fingerprints, sensitive to edit distance.

A text's k-mers are numbered by occurrence, so that repeats count. Each of
``tuples`` hash orders selects the two smallest numbered k-mers, keeps them in
text order and hashes the pair. Two texts agree in a pair only if they share
both k-mers in the same order, as texts a few edits apart mostly do.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.llm.words import _BYTE_CODE, mix, slices, text_bytes

K, TUPLES = 5, 64
_CODE = (_BYTE_CODE >> np.uint64(32)).astype(np.uint32)
_HEX = 4  # hexadecimal digits of a pair's hash


@cache
def _factors(count: int) -> np.ndarray:
    return (mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)


def _order(codes: np.ndarray) -> np.ndarray:
    """A stable order of 32-bit codes by two radix passes."""
    low = np.argsort((codes & 0xFFFF).astype(np.uint16), kind="stable")
    return low[np.argsort((codes[low] >> 16).astype(np.uint16), kind="stable")]


def _two_smallest(codes: np.ndarray, factors: np.ndarray, step: int = 1 << 12) -> np.ndarray:
    """For each factor, where codes times factor (32 bits) are smallest and second smallest; ties go to the earlier place."""
    row, buffer = np.arange(len(factors)), np.empty((len(factors), min(step, len(codes))), np.uint32)
    values, places = [], []
    for i in range(0, len(codes), step):
        part = codes[i:i + step]
        ranks = np.multiply(factors[:, None], part, out=buffer[:, :len(part)])
        for _ in range(2):
            best = ranks.argmin(1)
            values.append(ranks[row, best])
            places.append(best + i)
            ranks[row, best] = 2**32 - 1
    order = np.argsort(np.array(values), axis=0, kind="stable")[:2]
    return np.array(places)[order, row]


def order_min_hash(kmers: np.ndarray, tuples: int) -> np.ndarray:
    """16-bit pair hashes of one text's k-mer codes (32 bits), in text order."""
    if not len(kmers):
        return np.zeros(tuples, np.uint16)
    order = _order(kmers)
    ranked = kmers[order]
    at = np.arange(len(kmers), dtype=np.uint32)
    first = np.maximum.accumulate(np.where(np.r_[True, ranked[1:] != ranked[:-1]], at, 0))
    numbered = np.empty_like(kmers)
    numbered[order] = ranked + (at - first) * np.uint32(0x9E3779B1)
    numbered = (numbered ^ (numbered >> 15)) * np.uint32(0x2C1B3C6D)
    numbered ^= numbered >> 12
    place = _two_smallest(numbered, _factors(tuples))
    if len(numbered) == 1:
        place[1] = place[0]
    place.sort(0)
    codes = numbered[place].astype(np.uint64)
    return (mix(codes[0] * np.uint64(0x9E3779B97F4A7C15) + codes[1]) >> np.uint64(48)).astype(np.uint16)


def fingerprint_texts(texts: pa.Array, k: int = K, tuples: int = TUPLES) -> list[str]:
    """Fingerprints as hexadecimal strings; null counts as empty, and an empty text's fingerprint is the empty string."""
    data, offsets = text_bytes(texts)
    found = []
    for a, b in zip(offsets[:-1], offsets[1:]):
        codes = _CODE[data[a:b]]
        size = min(k, len(codes))
        kmers = np.zeros(len(codes) - size + 1 if size else 0, np.uint32)
        for i in range(size):
            kmers = kmers * np.uint32(0x01000193) + codes[i:len(codes) - size + 1 + i]
        found.append(order_min_hash(kmers, tuples).astype(">u2").tobytes().hex() if size else "")
    return found


def with_fingerprints(rows: DataFrame, texts: Sequence[str], k: int = K, tuples: int = TUPLES) -> DataFrame:
    """``rows`` with a column ``<name>_fingerprint`` in place of each text column named in ``texts``."""
    kept = [f for f in rows.schema if f.name not in texts]
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept] + [f"`{t}_fingerprint` string" for t in texts]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, texts[0]):
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in kept] + [pa.array(fingerprint_texts(batch.column(t), k, tuples), pa.string()) for t in texts],
                [f.name for f in kept] + [f"{t}_fingerprint" for t in texts])
    return rows.mapInArrow(hashed, ", ".join(kinds))


def likeness(a: Column, b: Column, tuples: int = TUPLES) -> Column:
    """0 to 1: about the share of text that two fingerprints' texts have in common, in the same order.

    A pair agrees with about the square of the probability s that a k-mer is shared, and 2s / (1 + s) is the share of
    text behind it. Two empty texts are alike; an empty and another one are not.
    """
    places = F.sequence(F.lit(0), F.lit(tuples - 1))
    equal = F.size(F.filter(places, lambda i: a.substr(i * _HEX + 1, F.lit(_HEX)) == b.substr(i * _HEX + 1, F.lit(_HEX))))
    s = F.sqrt(equal / F.lit(tuples))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(2 * s / (1 + s))
