"""Jobs that inspect and report on the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskstream.functions.payload import payload_text as payload_text_of
from taskstream.operators import messages, topic_health
from taskstream.plans import inputs
from taskstream.schema import ENVELOPE_SCHEMA, POSITION, RECORD_FIELDS
from taskstream.sinks.topic import rekey
from taskstream.streaming.ingest import RejectedMessageError
from taskstream.workspace import new_run_dir


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's payload as text, for inspection (no JSON parsing)."""
    t = inputs.topic(spark, tables_dir)
    return t.select("partition", "offset", payload_text_of(F.col("value")).alias("value"))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct message decoded against the task record, with position and status."""
    decoded = messages.decode_messages(inputs.topic(spark, tables_dir))
    return messages.distinct_positions(decoded).select(
        "partition", "offset", "timestamp", "status", *RECORD_FIELDS
    )


def quarantine_rejects(spark: SparkSession, tables_dir: str, raise_on_reject: bool = False) -> DataFrame:
    """Write every message that cannot become a table row to a quarantine folder, with its reason.

    With ``raise_on_reject`` the first of them, by position, is raised as an error once all are written.
    """
    folder = new_run_dir(spark, "quarantine")
    messages.rejected_messages(inputs.topic(spark, tables_dir)).write.parquet(folder)
    rejects = spark.read.parquet(folder)
    if raise_on_reject and (bad := rejects.orderBy(*POSITION).first()):
        raise RejectedMessageError(f"message {bad['topic']}/{bad['partition']}/{bad['offset']} rejected: {bad['status']}")
    return rejects


def rekey_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topic anew with every message keyed by its task, so that one partition holds a task's history in order."""
    folder = new_run_dir(spark, "rekeyed-topic")
    rekey(inputs.topic(spark, tables_dir), f"{folder}/topic", f"{folder}/quarantine")
    written = spark.read.parquet(f"{folder}/topic")
    key = payload_text_of(F.col("key")).alias("key")
    return written.select("source_partition", "source_offset", key, "partition", "offset", "timestamp", "value")


def message_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic partition and decoding status, copies once: the ingest's health report."""
    return topic_health.message_status_counts(inputs.topic(spark, tables_dir))


def reject_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day of producer time: messages, counts per status and the share rejected, to catch a broken producer."""
    return topic_health.reject_rate_daily(inputs.topic(spark, tables_dir))


def offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offset range, offsets missing in that range and repeated rows."""
    return topic_health.offset_gaps(inputs.topic(spark, tables_dir))


def late_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose producer time is older than some earlier-offset message of their partition, with the lateness in microseconds."""
    return topic_health.late_messages(inputs.topic(spark, tables_dir))


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed messages whose key text differs from the task_id inside the payload (a missing task_id counts as different)."""
    return topic_health.key_payload_mismatch(inputs.topic(spark, tables_dir))


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition: exact count, total and largest payload size, and approximate p50, p90 and p99 sizes."""
    return topic_health.payload_size_quantiles(inputs.topic(spark, tables_dir))


def unknown_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-level payload names outside the task record, with how many messages hold them and when: schema drift."""
    return topic_health.unknown_payload_fields(inputs.topic(spark, tables_dir))


def non_string_field_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record fields that arrive as JSON numbers, booleans, arrays or objects and are kept as their JSON text."""
    return topic_health.non_string_field_values(inputs.topic(spark, tables_dir))


def top_republished_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten task_ids with the most ok messages (the ingest's hot keys), with rank and share."""
    return topic_health.top_republished_tasks(inputs.topic(spark, tables_dir))


def daily_distinct_tasks_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: exact ok messages and an approximate count of distinct task_ids (HyperLogLog++, 1% standard error)."""
    return topic_health.daily_distinct_tasks_approx(inputs.topic(spark, tables_dir))


def publish_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish runs recovered from the topic: bursts separated by an hour or more of silence, with messages and distinct ok tasks."""
    return topic_health.publish_runs(inputs.topic(spark, tables_dir))


def dedup_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the topic to a new folder with each (topic, partition, offset) held once."""
    folder = new_run_dir(spark, "topic-dedup")
    messages.distinct_positions(inputs.topic(spark, tables_dir)).write.parquet(folder)
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(folder)


