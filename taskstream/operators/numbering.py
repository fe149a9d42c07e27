"""Numbering rows in sorted order without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskstream.workspace import stage

# ``monotonically_increasing_id`` holds the partition above these bits and the row below them.
ROW_BITS = 33


def number_in_order(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add ``name``: each row's place, from 0 without gaps, in its group sorted by ``order``.

    Rows are dealt out by ranges of (group, order), so a group of any size is sorted by many tasks.
    Each range numbers its own rows; what comes before them is summed over one small row per group
    and range. Ties are numbered in any order. The input is computed twice, as sorting samples it
    first: pass a stored table.
    """
    ranges = df.repartitionByRange(*group, *order).sortWithinPartitions(*group, *order)
    ranges = stage(ranges.withColumn("_row", F.monotonically_increasing_id()), df.sparkSession, "numbered")
    ranges = ranges.withColumn("_range", F.shiftright("_row", ROW_BITS)).withColumn("_group", F.struct(*group))
    sizes = ranges.groupBy("_group", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("_group").orderBy("_range")) - F.col("_size")
    starts = sizes.select("_group", "_range", (before - F.col("_first")).alias("_shift"))
    placed = ranges.join(starts, ["_group", "_range"])
    return placed.select(*df.columns, (F.col("_row") + F.col("_shift")).alias(name))
