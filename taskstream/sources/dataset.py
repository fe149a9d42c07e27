"""The raw benchmark dataset: one row per item, chosen by language and split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Dataset items stored as Parquet (a file or a folder, possibly partitioned)."""
    return spark.read.parquet(path)


def select_items(items: DataFrame, language: str = "python", split: str = "test") -> DataFrame:
    """Items of exactly one language and split.

    Written as a plain predicate on the scan, so Parquet row-group statistics or a
    folder partitioned by ``language`` and ``split`` skip everything else.
    """
    return items.where((F.col("language") == F.lit(language)) & (F.col("split") == F.lit(split)))
