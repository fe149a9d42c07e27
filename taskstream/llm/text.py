"""Words of whole texts as numpy arrays, computed over Arrow buffers.

A word is a run of characters other than the space and U+0009 to U+000D. Texts are handled in
chunks of about a megabyte that hold whole documents, so memory follows the longest text, not
the batch. Words are 64-bit hashes of their UTF-8 bytes; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LINE_END = np.zeros(256, bool)
LINE_END[0x0A] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def powers(n: int) -> np.ndarray:
    """BASE to the powers 0 to n - 1, modulo 2^64."""
    global _powers
    if len(_powers) < n:
        steps = np.full(max(n, 1024), BASE, np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit of its input."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Chunk:
    """Whole consecutive texts of a batch: rows ``first`` to ``first + len(bounds) - 1``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray  # byte offsets of the texts in data, one more than there are texts
    space: np.ndarray = field(default_factory=lambda: SPACE)  # which bytes separate words

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def _edges(self) -> tuple[np.ndarray, np.ndarray]:
        word = ~self.space[self.data]
        filled = self.bounds[:-1] < self.bounds[1:]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        for edge, at in ((first, self.bounds[:-1][filled]), (last, self.bounds[1:][filled] - 1)):
            edge[at] = word[at]
        return np.flatnonzero(first), np.flatnonzero(last) + 1

    @property
    def starts(self) -> np.ndarray:
        """Byte offset of each word."""
        return self._edges[0]

    @cached_property
    def lengths(self) -> np.ndarray:
        """Bytes in each word."""
        return self._edges[1] - self._edges[0]

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """Like ``bounds``, in words."""
        return np.searchsorted(self.starts, self.bounds)

    @cached_property
    def word_text(self) -> np.ndarray:
        """The text, counted from 0, that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.word_bounds))

    def lines(self) -> Chunk:
        """The same texts, with lines that aren't empty in place of words."""
        return Chunk(self.first, self.data, self.bounds, LINE_END)

    def per_text(self, marks: np.ndarray) -> np.ndarray:
        """How many bytes of each text are marked."""
        total = np.concatenate([[0], np.cumsum(marks)])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]

    def word_hashes(self, fold: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of each word's bytes; ``fold`` gives the byte to take for each byte."""
        return mix(self._sums(fold)(self.lengths))

    def prefix_hashes(self, sizes: list[int], fold: np.ndarray | None = None) -> list[np.ndarray]:
        """Hashes of the words' first bytes, for each size; a shorter word counts as it is."""
        sums = self._sums(fold)
        return [mix(sums(np.minimum(self.lengths, n)) + np.uint64(n)) for n in sizes]

    def joined(self, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words that ``keep`` marks, joined by one space within each text.

        Returns the bytes, where each text begins and ends in them, and where each word begins.
        """
        kept = np.concatenate([[0], np.cumsum(keep)])[self.word_bounds]
        sizes = self.lengths[keep] + 1
        last = kept[1:][kept[:-1] < kept[1:]] - 1
        sizes[last] -= 1
        ends = np.cumsum(np.concatenate([[0], sizes]))
        out = np.full(ends[-1], 0x20, np.uint8)
        lengths = self.lengths[keep]
        within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[np.repeat(ends[:-1], lengths) + within] = self.data[np.repeat(self.starts[keep], lengths) + within]
        return out, ends[kept], ends[:-1]

    def _sums(self, fold: np.ndarray | None):
        starts, lengths = self.starts, self.lengths
        if not len(starts):
            return lambda n: np.zeros(0, np.uint64)
        ends = np.cumsum(lengths)
        begins = ends - lengths
        offset = np.arange(ends[-1]) - np.repeat(begins, lengths)
        data = self.data[offset + np.repeat(starts, lengths)]
        if fold is not None:
            data = fold[data]
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[offset], out=total[1:])
        return lambda n: total[begins + n] - total[begins]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """The texts of an Arrow column, in order."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        end = min(max(end, first + 1), len(column))
        yield Chunk(first, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first])
        first = end
    # Python workers outlive their task, and Arrow would keep the memory of earlier batches.
    pa.default_memory_pool().release_unused()


def runs_of_words(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from each word on; the last n - 1 are left out. Runs may cross texts."""
    count = max(len(hashes) - n + 1, 0)
    total = np.zeros(count, np.uint64)
    for j, power in enumerate(powers(n)):
        total += hashes[j : j + count] * power
    return mix(total)


def within_texts(chunk: Chunk, n: int) -> np.ndarray:
    """Which runs of ``runs_of_words`` lie in a single text."""
    text = chunk.word_text
    return text[: max(len(text) - n + 1, 0)] == text[n - 1 :]
