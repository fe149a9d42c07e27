"""Jobs over the raw dataset: conforming, publishing, the scheduled ingest and dataset profiles."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskstream.functions.encode import encode_json
from taskstream.functions.payload import decode_json, payload_text
from taskstream.operators import profiles, records, versions
from taskstream.plans import inputs
from taskstream.schema import ENVELOPE_SCHEMA, KEY, RECORD_FIELDS
from taskstream.sinks.table import KeyedTable, ensure_namespace
from taskstream.sinks.topic import publish
from taskstream.sources.dataset import select_items
from taskstream.sources.topic import read_topic_stream
from taskstream.streaming.ingest import ingest_stream
from taskstream.workspace import new_run_dir


def conform_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset item as a task record: 15 fields in order, import as import_, an absent test_setup as ''."""
    return records.conform(inputs.items(spark, tables_dir))


def encode_decode_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of distinct conformed items that do not survive JSON encoding and decoding."""
    conformed = records.conform(inputs.items(spark, tables_dir)).dropDuplicates()
    encoded = conformed.select(
        F.struct(*[F.col(f) for f in RECORD_FIELDS]).alias("original"),
        payload_text(encode_json()).alias("payload"),
    )
    decoded = decode_json(encoded, "payload", keep=("original",))
    differing = F.array(*[
        F.when(~F.col(f).eqNullSafe(F.col("original").getField(f)), F.lit(f)) for f in RECORD_FIELDS
    ])
    return decoded.select(
        F.col("original").getField(KEY).alias(KEY),
        F.explode(F.filter(differing, lambda x: x.isNotNull())).alias("field"),
    )


def dataset_split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items, distinct tasks and items without imports per language and split, to size each publish run."""
    return profiles.dataset_split_counts(inputs.items(spark, tables_dir))


def task_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """task_ids that would collide or split in the table: several spellings of one normal form, or conflicting copies."""
    return profiles.task_id_conflicts(inputs.items(spark, tables_dir))


def publish_tasks(spark: SparkSession, tables_dir: str, language: str = "python", split: str = "test") -> DataFrame:
    """Conform one split of the dataset and append it to a topic, one keyed JSON message per item."""
    topic_dir = new_run_dir(spark, "topic")
    conformed = records.conform(select_items(inputs.items(spark, tables_dir), language, split))
    publish(conformed, topic_dir)
    published = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_dir)
    return published.select(payload_text(F.col("key")).alias(KEY), payload_text(F.col("value")).alias("payload"))


def publish_changed_items(spark: SparkSession, tables_dir: str, language: str = "python", split: str = "test") -> DataFrame:
    """Append to a topic only the items of one split that the table lacks or holds differently.

    The table is the stored one after the topic's messages. Once these messages are ingested, a
    second run finds nothing to publish.
    """
    topic_dir = new_run_dir(spark, "changed-items")
    chosen = records.conform(select_items(inputs.items(spark, tables_dir), language, split)).where(F.col(KEY) != "")
    held = versions.table_after(inputs.topic(spark, tables_dir), inputs.stored(spark, tables_dir))
    publish(versions.items_to_publish(chosen, held), topic_dir)
    published = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_dir)
    return published.select(payload_text(F.col("key")).alias(KEY), payload_text(F.col("value")).alias("payload"))


def daily_ingest(spark: SparkSession, tables_dir: str, language: str = "python", split: str = "test",
                 run_dir: str | None = None, table_name: str | None = None) -> DataFrame:
    """The scheduled run: conform and publish one split, then stream the topic into the table.

    ``run_dir`` keeps the topic, table, checkpoint and quarantine; running again with the
    same folder appends the split to the topic again and leaves the table as it was. The table is
    registered in the catalog as ``table_name``, by default one in ``taskstream`` named for the folder.
    """
    run_dir = run_dir or new_run_dir(spark, "daily")
    conformed = records.conform(select_items(inputs.items(spark, tables_dir), language, split))
    publish(conformed, f"{run_dir}/topic")
    name = table_name or f"taskstream.tasks_{hashlib.sha1(run_dir.encode()).hexdigest()[:10]}"
    ensure_namespace(spark, name.split(".")[0])
    table = KeyedTable(spark, f"{run_dir}/table", name).ensure()
    ingest_stream(
        read_topic_stream(spark, f"{run_dir}/topic"),
        table,
        checkpoint=f"{run_dir}/checkpoint",
        quarantine_path=f"{run_dir}/quarantine",
    )
    return table.read()


