"""Streaming jobs over the topic: ingest, archive, hourly counts and changed-prompt generation.

Each job streams the topic from its first message with a checkpoint, drains the
backlog (``availableNow``) and returns what it wrote, read back as a batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taskstream.operators.generation import load_stand_in, settings_for
from taskstream.plans import inputs
from taskstream.plans.inputs import TOPIC_FILE
from taskstream.plans.table_jobs import stored_table
from taskstream.sources.topic import read_topic_stream
from taskstream.streaming.counts import hourly_counts_stream, read_hourly_counts
from taskstream.streaming.generate import generate_changed_stream, read_completions, seed_prompt_history
from taskstream.streaming.ingest import ingest_stream, read_quarantine, replay_quarantine
from taskstream.streaming.monitor import archive_json, read_archive
from taskstream.workspace import new_run_dir


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tables folder's topic, one file or a folder of them, as a stream from its first message."""
    return read_topic_stream(spark, f"{tables_dir.rstrip('/')}/{TOPIC_FILE}")


def ingest_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the whole topic into the stored table; latest ok message per task_id wins."""
    run_dir = new_run_dir(spark, "ingest")
    table = stored_table(spark, tables_dir)
    ingest_stream(topic_stream(spark, tables_dir), table, f"{run_dir}/checkpoint", f"{run_dir}/quarantine")
    return table.read()


def quarantine_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic, then replay its quarantine with the repaired payloads into the same table."""
    run_dir = new_run_dir(spark, "replay")
    table = stored_table(spark, tables_dir)
    ingest_stream(topic_stream(spark, tables_dir), table, f"{run_dir}/checkpoint", f"{run_dir}/quarantine")
    held = read_quarantine(spark, f"{run_dir}/quarantine")
    repairs = inputs.table(spark, tables_dir, "repaired_messages")
    replay_quarantine(held, repairs, table, f"{run_dir}/still-quarantined", "replay")
    return table.read()


def archive_raw_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every raw payload as checkpointed JSON-lines files and read the archive back."""
    run_dir = new_run_dir(spark, "archive")
    archive_json(topic_stream(spark, tables_dir), f"{run_dir}/archive", f"{run_dir}/checkpoint")
    return read_archive(spark, f"{run_dir}/archive")


def hourly_message_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic and count distinct messages per UTC hour of producer time; the final counts."""
    run_dir = new_run_dir(spark, "hourly")
    hourly_counts_stream(topic_stream(spark, tables_dir), f"{run_dir}/counts", f"{run_dir}/checkpoint")
    return read_hourly_counts(spark, f"{run_dir}/counts")


def stream_generate_changed_tasks(spark: SparkSession, tables_dir: str, config_id: int = 1, loader=load_stand_in) -> DataFrame:
    """Stream the topic and generate completions once for each new or changed prompt of a task."""
    run_dir = new_run_dir(spark, "changed-prompts")
    seed_prompt_history(inputs.stored(spark, tables_dir), f"{run_dir}/history")
    settings = settings_for(inputs.settings(spark, tables_dir), config_id)
    generate_changed_stream(topic_stream(spark, tables_dir), f"{run_dir}/completions", f"{run_dir}/history",
                            f"{run_dir}/checkpoint", settings, loader)
    return read_completions(spark, f"{run_dir}/completions", f"{run_dir}/history")
