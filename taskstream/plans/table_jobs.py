"""Jobs over the keyed task table: reads, profiles, upserts, maintenance and version audits."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskstream.operators import profiles, records, versions
from taskstream.operators.messages import latest_records, ok_messages
from taskstream.plans import inputs
from taskstream.schema import KEY, RECORD_FIELDS
from taskstream.sinks.table import KeyedTable, ensure_namespace
from taskstream.sources.dataset import select_items
from taskstream.workspace import new_run_dir

NAMESPACE = "taskstream"
DEFAULT_AS_OF = datetime(2026, 5, 1, tzinfo=timezone.utc)


def stored_table(spark: SparkSession, tables_dir: str, name: str | None = None) -> KeyedTable:
    """A fresh keyed table holding the stored task rows (written_at dropped)."""
    table = KeyedTable(spark, new_run_dir(spark, "table"), name).ensure()
    table.import_rows(versions.stored_records(inputs.stored(spark, tables_dir)))
    return table


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the keyed table through the catalog, refreshed first, one current row per task_id."""
    ensure_namespace(spark, NAMESPACE)
    name = f"{NAMESPACE}.tasks_{uuid.uuid4().hex[:8]}"
    return stored_table(spark, tables_dir, name).read()


def select_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored task's key and prompt, as stored, for the code model."""
    return records.select_prompts(inputs.stored(spark, tables_dir))


def first_prompts(spark: SparkSession, tables_dir: str, n: int = 1) -> DataFrame:
    """The first ``n`` stored prompts by task_id (byte order), for a quick generation check."""
    return records.first_prompts(inputs.stored(spark, tables_dir), n)


def bug_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tasks per exact bug category (null included) and their share."""
    return profiles.bug_type_counts(inputs.stored(spark, tables_dir))


def null_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record field of the stored table: rows, nulls, empty strings and white-space-only strings."""
    return profiles.null_field_profile(inputs.stored(spark, tables_dir))


def prompt_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task_id language prefix: tasks, null or empty prompts, and prompt length in code points."""
    return profiles.prompt_length_profile(inputs.stored(spark, tables_dir))


def batch_upsert(spark: SparkSession, tables_dir: str, language: str = "python", split: str = "test") -> DataFrame:
    """Upsert one language's split of conformed dataset items into the stored table."""
    table = stored_table(spark, tables_dir)
    batch = records.conform(select_items(inputs.items(spark, tables_dir), language, split))
    table.upsert(batch, segment="items-batch")
    return table.read()


def rebuild_table_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill a new table from the whole topic: the latest ok message per task_id."""
    table = KeyedTable(spark, new_run_dir(spark, "rebuilt")).ensure()
    latest = latest_records(inputs.topic(spark, tables_dir))
    table.write_segment(
        latest.select(
            *RECORD_FIELDS,
            F.col("timestamp").alias("_ts"),
            F.col("partition").alias("_partition"),
            F.col("offset").alias("_offset"),
        ),
        "backfill",
    )
    return table.read()


def compact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Collapse stored rows and every topic version into one row per task_id at a new location."""
    old = stored_table(spark, tables_dir)
    ok = ok_messages(inputs.topic(spark, tables_dir))
    old.write_segment(
        ok.select(
            *RECORD_FIELDS,
            F.col("timestamp").alias("_ts"),
            F.col("partition").alias("_partition"),
            F.col("offset").alias("_offset"),
        ),
        "topic-versions",
    )
    counts = old.versions().groupBy(KEY).agg(
        F.count_distinct(F.struct("_partition", "_offset")).alias("versions")
    )
    new = old.compact(new_run_dir(spark, "compacted"))
    return new.read().join(counts, KEY, "left").select(*RECORD_FIELDS, F.col("versions").cast("long"))


def table_as_of(spark: SparkSession, tables_dir: str, at: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The keyed table as it stood at ``at``: stored rows replaced by the latest ok message up to then."""
    return versions.table_as_of(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir), at)


def merge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before an upsert: per task_id with ok messages, insert, update (with the fields that change) or unchanged."""
    return versions.merge_preview(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))


def task_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ok message, its version number within the task and the fields it changed from the previous version."""
    return versions.task_version_history(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))


def task_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per task with ok messages: messages, partitions, first and last time, and how many changed the record."""
    return versions.task_activity(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))


def growth_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic replayed publish run by publish run into the stored table: rows inserted, updated and held after each run."""
    return versions.growth_by_run(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))


def items_table_reconcile(spark: SparkSession, tables_dir: str, language: str = "python",
                          split: str = "test") -> DataFrame:
    """Compare one split's conformed items with the table after the topic is applied."""
    table = versions.table_after(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))
    chosen = records.conform(select_items(inputs.items(spark, tables_dir), language, split))
    return versions.reconcile_items(chosen, table)


def stale_stored_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored tasks that no ok topic message touched."""
    return versions.stale_stored_tasks(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))


def field_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record field, how many ok messages changed it and in how many tasks."""
    return versions.field_change_counts(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))
