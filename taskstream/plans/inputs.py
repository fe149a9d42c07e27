"""Loading the input tables of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskstream.schema import ENVELOPE_SCHEMA

TOPIC_FILE = "topic_messages.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One named Parquet table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic copy, read with the envelope schema."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{tables_dir.rstrip('/')}/{TOPIC_FILE}")


def stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed task table as stored before the topic's window."""
    return table(spark, tables_dir, "stored_tasks")


def items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw benchmark dataset."""
    return table(spark, tables_dir, "task_items")


def progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Progress events of streaming queries."""
    return table(spark, tables_dir, "progress_reports")


def settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generation settings, one row per configuration."""
    return table(spark, tables_dir, "gen_settings")
