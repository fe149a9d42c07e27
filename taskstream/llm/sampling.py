"""Samples of a bounded size, the same on every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def place(key: str, seed: int = 0) -> Column:
    """A number from 0 to below 1 that depends on the row's key alone."""
    return F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit(seed)), F.lit(1 << 40)) / (1 << 40)


def per_class(df: DataFrame, key: str, label: str, rows: int) -> tuple[DataFrame, dict]:
    """About ``rows`` rows of each value of ``label``, or all if there are fewer.

    Also returns the number of rows of each value. There must be few values, as of a language or
    a yes-or-no label; null is none of them.
    """
    df = df.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), rows / n).otherwise(share)
    return df.where(place(key) < share), counts
