"""Edit distances of many pairs of texts at once, 63 rows of each pair's table in one machine word.

This is Myers' bit-parallel algorithm: going along the longer text, two words per 63 characters of the
shorter one say where the distance rises and falls from row to row. All pairs of a batch take each
step together.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAIRS = 4096
# Masks (one per pair, distinct character and word) and characters held at once.
MASKS = 1 << 24
# Pairs whose shorter text is longer are few to a batch; Spark compares them one by one.
MAX_SHORTER = 2048

# Rows of the table in each word; the top bit takes what an addition carries over.
ROWS = 63
ONE, TOP, LOW = np.uint64(1), np.uint64(63), np.uint64((1 << 63) - 1)


def _code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts in a row, and how many each text has."""
    data = "".join(texts).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(data, np.uint32), np.fromiter(map(len, texts), np.int64, len(texts))


def edit_distances(pairs: list[tuple[str, str]]) -> np.ndarray:
    """The least number of code points to insert, delete or replace to turn one text into the other."""
    sizes = np.array([sorted(map(len, pair)) for pair in pairs], np.int64).reshape(-1, 2)
    order = np.lexsort((-sizes[:, 1], -(-sizes[:, 0] // ROWS)))
    found = np.zeros(len(pairs), np.int64)
    for first in range(0, len(order), PAIRS):
        some = order[first : first + PAIRS]
        some = some[np.argsort(-sizes[some, 1], kind="stable")]
        found[some] = _distances([sorted(pairs[i], key=len) for i in some])
    return found


def _distances(pairs: list[list[str]]) -> np.ndarray:
    """Distances of (shorter, longer) pairs, the longest first."""
    (short, m), (long, n) = (_code_points([p[side] for p in pairs]) for side in (0, 1))
    alphabet, letter = np.unique(short, return_inverse=True)
    count, words = len(pairs), max(-(-int(m.max()) // ROWS), 1)
    if count > 1 and max(words * (len(alphabet) + 1) * count, len(long)) > MASKS:
        return np.concatenate([_distances(pairs[: count // 2]), _distances(pairs[count // 2 :])])

    # Where each character stands in each shorter text; the last one stands for all others.
    row = np.arange(len(short)) - np.repeat(np.cumsum(m) - m, m)
    masks = np.zeros((words, (len(alphabet) + 1) * count), np.uint64)
    place = letter * count + np.repeat(np.arange(count), m)
    np.bitwise_or.at(masks, (row // ROWS, place), ONE << (row % ROWS).astype(np.uint64))
    letters = np.full(sys.maxunicode + 1, len(alphabet), np.int32)
    letters[alphabet] = np.arange(len(alphabet))
    long = letters[long]

    starts, pair = np.cumsum(n) - n, np.arange(count)
    rises, falls = np.full((words, count), LOW), np.zeros((words, count), np.uint64)
    active = np.searchsorted(-n, -np.arange(int(n.max())), "left")  # pairs with more than j characters
    for j, k in enumerate(active.tolist()):
        rise, fall = rises[:, :k], falls[:, :k]
        same = masks.take(long.take(starts[:k] + j) * count + pair[:k], axis=1, mode="clip")
        level = same & rise
        level += rise
        for w in range(1, words):
            level[w] += level[w - 1] >> TOP
        level ^= rise
        level |= same
        same |= fall
        down = level & rise
        level |= rise
        up = np.invert(level, out=level)
        up |= fall
        for change in (up, down):  # from each row to the next, also across words
            change <<= ONE
            change[1:] |= change[:-1] >> TOP
        up[0] |= ONE
        np.bitwise_and(up, same, out=fall)
        up |= same
        np.invert(up, out=up)
        up |= down
        np.bitwise_and(up, LOW, out=rise)
    used = (ONE << np.clip(m - ROWS * np.arange(words)[:, None], 0, ROWS).astype(np.uint64)) - ONE
    change = np.bitwise_count(rises & used).astype(np.int64) - np.bitwise_count(falls & used)
    return n + change.sum(axis=0)


@F.pandas_udf(T.LongType())
def _edit_distance(a: pd.Series, b: pd.Series) -> pd.Series:
    both = (a.notna() & b.notna()).to_numpy()
    out = np.zeros(len(a), np.int64)
    out[both] = edit_distances(list(zip(a[both], b[both], strict=True)))
    return pd.Series(out).where(both).astype("Int64")


def edit_distance(a: Column, b: Column) -> Column:
    """The edit distance of two text columns in code points; null if either is null."""
    long = F.least(F.length(a), F.length(b)) > MAX_SHORTER
    batched = _edit_distance(F.when(~long, a), F.when(~long, b))
    return F.when(long, F.levenshtein(a, b)).otherwise(batched)
