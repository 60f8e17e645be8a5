"""An n-gram trie in flat arrays: Elias-Fano pointers, sorted successors and one-byte scores.

A level holds, for every context of the level above, its successors' word numbers in ascending
order. Where a context's successors begin is a monotone sequence, stored by Elias-Fano coding: low
bits as they are, high bits as gaps in a bit vector. Levels live in one buffer that can be mapped
from a file. All lookups work on whole numpy arrays of queries.
"""

from __future__ import annotations

import mmap
import tempfile

import numpy as np


class EliasFano:
    """A monotone sequence of integers from 0 with access by index."""

    def __init__(self, low: np.ndarray, high: np.ndarray, ones: np.ndarray, shift: int):
        self.low, self.high, self.ones, self.shift = low, high, ones, shift

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        shift = max(int(np.log2(max(int(values[-1]), 1) / len(values))) if int(values[-1]) > len(values) else 0, 0)
        places = (values >> np.uint64(shift)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(places[-1]) // 64 + 1, dtype=np.uint64)
        np.bitwise_or.at(high, places // 64, np.uint64(1) << (places % 64).astype(np.uint64))
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)[:-1]])
        return cls((values & np.uint64((1 << shift) - 1)).astype(np.min_scalar_type((1 << shift) - 1)), high, ones, shift)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """The values at ``index``: the place of the index-th one tells the high bits."""
        word = np.searchsorted(self.ones, index, side="right") - 1
        rank, bits = (index - self.ones[word]).astype(np.uint64), self.high[word]
        place = np.zeros(len(index), dtype=np.uint64)
        for width in (32, 16, 8, 4, 2, 1):
            step = np.uint64(width)
            below = np.bitwise_count((bits >> place) & np.uint64((1 << width) - 1)).astype(np.uint64)
            upper = below <= rank
            rank -= np.where(upper, below, np.uint64(0))
            place += np.where(upper, step, np.uint64(0))
        return ((word * 64 + place.astype(np.int64) - index) << self.shift) | self.low[index]


class Level:
    """The successors of every context, with a quantised score each."""

    def __init__(self, begins: EliasFano, successors: np.ndarray, codes: np.ndarray, book: np.ndarray):
        self.begins, self.successors, self.codes, self.book = begins, successors, codes, book

    @classmethod
    def of(cls, contexts: int, context: np.ndarray, successor: np.ndarray, score: np.ndarray) -> Level:
        """A level over rows sorted by context and successor."""
        begins = np.searchsorted(context, np.arange(contexts + 1))
        return cls(EliasFano.of(begins), successor.astype(np.uint32), *quantised(score))

    def find(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """The row of each (context, word), or -1. Negative contexts and words are in none."""
        found = np.full(len(context), -1, dtype=np.int64)
        if not len(self.successors):
            return found
        rows = np.flatnonzero((context >= 0) & (word >= 0))
        asked, wanted = context[rows], word[rows]
        runs = np.flatnonzero(np.diff(asked, prepend=-1))  # equal contexts in a row are read once
        length = np.diff(np.append(runs, len(asked)))
        begin, end = (np.repeat(self.begins[asked[runs] + next], length) for next in (0, 1))
        low, wanted = begin.copy(), wanted.astype(np.uint32)
        step = 1 << max(int((end - begin).max(initial=0)), 1).bit_length() - 1
        while step:  # ahead by halving steps to the first successor that is not below the word
            ahead = low + step
            below = self.successors.take(ahead - 1, mode="clip") < wanted
            below &= ahead <= end
            low += step * below
            step >>= 1
        hit = (low < end) & (self.successors.take(low, mode="clip") == wanted)
        found[rows[hit]] = low[hit]
        return found

    def score(self, row: np.ndarray) -> np.ndarray:
        return self.book[self.codes[row]]


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One-byte codes of ``values`` and the book of their 256 means, by equal shares of the values."""
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(256)
    edges = np.unique(np.quantile(values, np.arange(1, 256) / 256))
    codes = np.searchsorted(edges, values, side="right").astype(np.uint8)
    count = np.bincount(codes, minlength=256)
    return codes, np.bincount(codes, values, minlength=256) / np.maximum(count, 1)


def mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The same arrays in a memory-mapped temporary file, which vanishes with its last user."""
    with tempfile.TemporaryFile() as file:
        places = {}
        for name, a in arrays.items():
            file.write(b"\0" * (-file.tell() % 64))
            places[name] = file.tell()
            file.write(np.ascontiguousarray(a).tobytes())
        file.write(b"\0")
        file.flush()
        area = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
    return {name: np.frombuffer(area, a.dtype, a.size, places[name]).reshape(a.shape) for name, a in arrays.items()}
