"""Jobs over streaming progress reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskstream.operators import coverage, progress
from taskstream.operators.lag import partition_lag
from taskstream.plans import inputs
from taskstream.schema import ENVELOPE_SCHEMA
from taskstream.sinks.table import KeyedTable
from taskstream.streaming.ingest import restore_skipped
from taskstream.workspace import new_run_dir, stage


def stream_progress_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per streaming query run: name, batch range, batches, rows read, trigger time, start, end and mean processing rate."""
    return progress.stream_progress_summary(inputs.progress(spark, tables_dir))


def replayed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches reported by two or more runs of a query (rerun after a restart), with the latest report's row count."""
    return progress.replayed_batches(inputs.progress(spark, tables_dir))


def query_daily_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query and UTC day: batches, empty batches, rows read, and total and largest trigger time."""
    return progress.query_daily_throughput(inputs.progress(spark, tables_dir))


def trigger_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query: approximate p50, p95 and p99 of trigger time, with the exact count and maximum."""
    return progress.trigger_time_quantiles(inputs.progress(spark, tables_dir))


def source_offset_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches whose source does not start where the previous batch's latest report ended, or whose previous batch is missing."""
    return progress.source_offset_continuity(inputs.progress(spark, tables_dir))


def empty_batch_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per query run: distinct batches, those that read no rows, and their share, to spot idle triggering."""
    return progress.empty_batch_share(inputs.progress(spark, tables_dir))


def topic_partition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest and topic partition, the messages after its last committed offset, to alert on a stalled stream."""
    return partition_lag(inputs.table(spark, tables_dir, "ingest_progress"), inputs.topic(spark, tables_dir))


def ingest_delay_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest and UTC day, how long published messages waited to be read: median, 95th percentile and maximum."""
    return coverage.ingest_delay_daily(inputs.table(spark, tables_dir, "ingest_progress"), inputs.topic(spark, tables_dir))


def recover_skipped_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the messages that each ingest moved past without reading and upsert them into a table of its own."""
    run_dir = new_run_dir(spark, "recovery")
    topic = inputs.topic(spark, tables_dir)
    found = stage(coverage.skipped_messages(inputs.table(spark, tables_dir, "ingest_progress"), topic), spark, "outcomes")
    restore_skipped(found, topic, lambda query: KeyedTable(spark, f"{run_dir}/tables/{query}").ensure(), f"{run_dir}/quarantine")
    return found


def trim_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topic anew without the messages that neither a running nor a new ingest needs."""
    folder = new_run_dir(spark, "trimmed-topic")
    progress_events = inputs.table(spark, tables_dir, "ingest_progress")
    coverage.needed_messages(progress_events, inputs.topic(spark, tables_dir)).write.parquet(folder)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(folder)
