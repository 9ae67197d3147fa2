"""Token ids of many texts, with each distinct word encoded once.

For tokenizers that never join characters across white space, a text's ids are
its words' ids end to end. A Python worker keeps the words that it has seen.
"""

from __future__ import annotations

import os
from functools import cache

import numpy as np

from churnwise.llm.words import Words

WORDS_KEPT = 4_000_000


class WordTokens:
    """Ids of words, looked up by the words' hashes."""

    def __init__(self, file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(file)
        self.clear()

    def clear(self) -> None:
        self.hashes, self.starts, self.sizes = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids, self.used = np.empty(1 << 16, np.uint32), 0

    def find(self, words: Words) -> np.ndarray:
        """The place of each word in ``starts`` and ``sizes``."""
        distinct, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > WORDS_KEPT:
            self.clear()
        at = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.append(self.hashes, 0)[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
        if len(new):
            encoded = self.tokenizer.encode_batch_fast([words.word(i).decode() for i in first[new]], add_special_tokens=False)
            found = [e.ids for e in encoded]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            end = self.used + int(sizes.sum())
            if end > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.empty(max(end, 2 * len(self.ids)) - self.used, np.uint32)])
            self.ids[self.used:end] = np.fromiter((i for ids in found for i in ids), np.uint32, end - self.used)
            place = at[new]
            self.starts = np.insert(self.starts, place, self.used + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, place, sizes)
            self.hashes = np.insert(self.hashes, place, distinct[new])
            self.used = end
            at = np.searchsorted(self.hashes, distinct)
        return at[which]

    def counts(self, words: Words) -> np.ndarray:
        """Number of ids of each text."""
        place = self.find(words) if len(words.hashes) else np.empty(0, np.int64)
        return np.diff(np.r_[0, np.cumsum(self.sizes[place])][words.first])

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and the offsets at which texts begin."""
        if not len(words.hashes):
            return np.empty(0, np.uint32), np.zeros(len(words.first), np.int64)
        place = self.find(words)
        sizes = self.sizes[place]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[place] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.r_[0, ends][words.first]


@cache
def word_tokens(file: str) -> WordTokens:
    return WordTokens(file)
