"""A compressed full-text index over sequences of words, searched backwards for many patterns at once."""

from __future__ import annotations

import numpy as np

from taskstream.llm.text import mix, runs_of_words

SORTED_WORDS = 64  # suffixes are sorted by this many words, more than any pattern has


class WaveletMatrix:
    """Counts a symbol before a position, in one step per bit of the alphabet."""

    def __init__(self, symbols: np.ndarray, size: int):
        self.levels = []
        for shift in reversed(range(max(int(size - 1).bit_length(), 1))):
            bit = (symbols >> shift & 1).astype(bool)
            words = np.packbits(np.pad(bit, (0, 64 - len(bit) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((shift, words, before, len(bit) - int(bit.sum())))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def place(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where the symbols before ``at`` end in the matrix's last order."""
        for shift, words, before, zeros in self.levels:
            word = at >> 6
            part = words[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[word] + np.bitwise_count(part)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at


class FMIndex:
    """An index of word sequences (hashes), which are kept apart by a separator."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, length: int):
        """``length``: words in the patterns whose occurrences ``occurrences`` counts."""
        self.length, self.bounds = length, bounds
        self.alphabet, ids = np.unique(words, return_inverse=True)
        self.text = np.insert(ids + 1, bounds[1:], 0)
        self.ends = bounds[1:] + np.arange(len(bounds) - 1)  # the separators' places
        n = len(self.text)
        rank, step = self.text.astype(np.int64), 1
        while step < SORTED_WORDS:
            following = np.concatenate([rank[step:], np.zeros(min(step, n), np.int64)])[:n]
            _, rank = np.unique(rank * (n + 1) + following, return_inverse=True)
            step *= 2
        order = np.argsort(rank, kind="stable")
        transformed = self.text[order - 1]
        self.matrix = WaveletMatrix(transformed, len(self.alphabet) + 1)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(self.text, minlength=len(self.alphabet) + 1))])
        # Suffixes that agree in length - 1 words stand together: where their groups begin and end.
        padded = np.concatenate([self.text, np.zeros(length, np.int64)]).astype(np.uint64)
        group = runs_of_words(mix(padded), length - 1)[:n][order]
        new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        number = np.repeat(np.arange(len(new)), np.diff(np.append(new, n)))
        self.group_start, self.group_end = new[number], np.append(new, n)[number + 1]

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One step of backward search: the suffixes that begin with ``symbol`` and then as before."""
        begin = self.matrix.place(symbol, np.zeros_like(low))
        return tuple(self.first[symbol] + self.matrix.place(symbol, x) - begin for x in (low, high))

    def occurrences(self) -> np.ndarray:
        """For each word of the indexed sequences, how often the ``length`` words from it on occur.

        All sequences are read at once from their last word to their first, with one step of
        backward search per word. A match that has reached ``length`` words gives up its last word
        before it takes the next one in front, so the count at a word says whether the match there
        is at least ``length`` long elsewhere. Zero where fewer words are left in the sequence.
        """
        sizes = np.diff(self.bounds)
        out = np.zeros(int(self.bounds[-1]), np.int64)
        low, high = np.zeros(len(sizes), np.int64), np.full(len(sizes), len(self.text))
        for read in range(int(sizes.max(initial=0))):
            active = np.flatnonzero(sizes > read)
            a, b = low[active], high[active]
            if read >= self.length:
                a, b = self.group_start[a], self.group_end[a]
            a, b = self.extend(self.text[self.ends[active] - 1 - read], a, b)
            low[active], high[active] = a, b
            if read >= self.length - 1:
                out[self.bounds[active + 1] - 1 - read] = b - a
        return out
