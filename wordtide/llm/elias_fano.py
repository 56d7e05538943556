"""Elias-Fano sequences and a two-level trie of word pairs, as flat arrays that can be memory-mapped."""

from __future__ import annotations

import mmap
import tempfile

import numpy as np

_ONE, _SIX, _LOW6 = np.uint64(1), np.uint64(6), np.uint64(63)


class EliasFano:
    """A non-decreasing sequence of numbers in about 2 + log2(largest / length) bits each."""

    def __init__(self, length: int, low_bits: int, high: np.ndarray, ranks: np.ndarray, low: np.ndarray) -> None:
        self.length, self.low_bits, self.high, self.ranks, self.low = length, low_bits, high, ranks, low

    @classmethod
    def build(cls, values: np.ndarray) -> EliasFano:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, int(values[-1]) // n if n else 0).bit_length()
        high = np.zeros(((int(values[-1]) >> low_bits) + n) // 64 + 1 if n else 1, np.uint64)
        ones = (values >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        np.bitwise_or.at(high, (ones >> _SIX).astype(np.int64), _ONE << (ones & _LOW6))
        low = np.zeros(n * low_bits // 64 + 2, np.uint64)
        if low_bits:
            rest, at = values & np.uint64((1 << low_bits) - 1), np.arange(n, dtype=np.uint64) * np.uint64(low_bits)
            word, shift = (at >> _SIX).astype(np.int64), at & _LOW6
            np.bitwise_or.at(low, word, rest << shift)
            np.bitwise_or.at(low, word + 1, rest >> _ONE >> (_LOW6 - shift))
        return cls(n, low_bits, high, np.concatenate(([0], np.cumsum(np.bitwise_count(high), dtype=np.int64))), low)

    def __getitem__(self, index: np.ndarray) -> np.ndarray:
        """Values at the given places: the place of a set bit gives the high part, the low part is stored as it is."""
        word = np.searchsorted(self.ranks, index, "right") - 1
        bits, skip, place = self.high[word], index - self.ranks[word], np.zeros(len(index), np.int64)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(bits & np.uint64((1 << width) - 1)).astype(np.int64)
            up = skip >= below
            skip, place = np.where(up, skip - below, skip), place + up * width
            bits = np.where(up, bits >> np.uint64(width), bits)
        high = (word * 64 + place - index).astype(np.uint64) << np.uint64(self.low_bits)
        if not self.low_bits:
            return high
        at = index.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (at >> _SIX).astype(np.int64), at & _LOW6
        return high | (self.low[word] >> shift | self.low[word + 1] << _ONE << (_LOW6 - shift)) & np.uint64((1 << self.low_bits) - 1)

    def successor(self, values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Place of the first number from ``first`` to before ``last`` that is not below the value; ``last`` if none is."""
        low, high = first.copy(), last.copy()
        at = np.flatnonzero(low < high)
        while len(at):
            middle = (low[at] + high[at]) >> 1
            below = self[middle] < values[at]
            low[at], high[at] = np.where(below, middle + 1, low[at]), np.where(below, high[at], middle)
            at = at[low[at] < high[at]]
        return low


def mapped(array: np.ndarray) -> np.ndarray:
    """The array in a memory-mapped file without a name, so that it needs no heap and leaves nothing behind."""
    if not array.nbytes:
        return array
    with tempfile.TemporaryFile() as file:
        array.tofile(file)
        file.flush()
        return np.frombuffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ), array.dtype)


class PairTrie:
    """Words, and below each the words seen before it with a quantised value.

    ``words`` and ``before`` are sorted hashes.  The second level numbers the
    contexts of all words in one rising sequence, and pointers say where each
    word's contexts begin.
    """

    def __init__(self, words: np.ndarray, pairs_of: np.ndarray, before: np.ndarray, context_bits: int, codes: np.ndarray) -> None:
        self.context_bits = context_bits
        word_of = np.repeat(np.arange(len(words), dtype=np.uint64), pairs_of)
        self.words = self._stored(words)
        self.pointers = self._stored(np.concatenate(([0], np.cumsum(pairs_of))))
        self.contexts = self._stored(word_of << np.uint64(context_bits) | before.astype(np.uint64))
        self.codes = mapped(codes)

    @staticmethod
    def _stored(values: np.ndarray) -> EliasFano:
        level = EliasFano.build(values)
        level.high, level.ranks, level.low = mapped(level.high), mapped(level.ranks), mapped(level.low)
        return level

    def find_words(self, words: np.ndarray) -> np.ndarray:
        """Number of each word, -1 if it is not there."""
        if not self.words.length:
            return np.full(len(words), -1)
        at = self.words.successor(words, np.zeros(len(words), np.int64), np.full(len(words), self.words.length))
        return np.where((at < self.words.length) & (self.words[np.minimum(at, self.words.length - 1)] == words), at, -1)

    def find_pairs(self, word: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Code of each pair of a word's number and the hash of the word before it, 0 if it is not there."""
        out, known = np.zeros(len(word), np.uint8), np.flatnonzero(word >= 0)
        if not len(known) or not self.contexts.length:
            return out
        word, first = word[known], self.pointers[word[known]].astype(np.int64)
        last = self.pointers[word + 1].astype(np.int64)
        wanted = word.astype(np.uint64) << np.uint64(self.context_bits) | before[known].astype(np.uint64)
        at = self.contexts.successor(wanted, first, last)
        there = at < last
        there[there] = self.contexts[at[there]] == wanted[there]
        out[known[there]] = self.codes[at[there]]
        return out
