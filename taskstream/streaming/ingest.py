"""Streaming ingest of a topic into the keyed task table, with a quarantine for rejects.

Each micro-batch is decoded once and persisted, because two outputs come from it: the
latest ok record per task_id (reduced within the batch, so a hot task writes one row
per batch) goes to the table as one segment, and rejected messages go to the
quarantine with their status. Both writes overwrite a folder named for the batch, so
a batch that runs again after a failure leaves no duplicates. The checkpoint records
consumed offsets; a restarted query resumes after the last committed batch.

With ``availableNow`` the query drains the backlog and stops, which suits a scheduled
run; a processing-time trigger keeps it running.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskstream.operators.keyed import latest_by_key
from taskstream.operators.messages import VERSION_ORDER, decode_messages, distinct_positions
from taskstream.schema import KEY, OK, POSITION, RECORD_FIELDS
from taskstream.sinks.table import KeyedTable
from taskstream.workspace import path_exists

QUARANTINE_COLUMNS = ("topic", "partition", "offset", "timestamp", "status", "payload")


class RejectedMessageError(RuntimeError):
    """Raised when a batch holds a message that cannot become a table row."""


def writer_name(checkpoint: str) -> str:
    """A stable name for the segments one streaming query writes."""
    return "stream-" + hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]


def ingest_batch(batch: DataFrame, table: KeyedTable, quarantine_path: str, segment: str,
                 raise_on_reject: bool = False, lenient: bool = False) -> None:
    """Upsert one batch of topic messages into ``table`` and set its rejects aside."""
    decoded = decode_messages(batch, keep=("topic", "partition", "offset", "timestamp"), keep_text=True, lenient=lenient)
    decoded = decoded.withColumn("value", F.when(F.col("status") != OK, F.col("value")))  # only rejects need it
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rejects = distinct_positions(
            decoded.where(F.col("status") != OK).select(
                "topic", "partition", "offset", "timestamp", "status", F.col("value").alias("payload")
            )
        )
        if raise_on_reject and rejects.take(1):
            bad = rejects.orderBy(*POSITION).first()
            raise RejectedMessageError(
                f"message {bad['topic']}/{bad['partition']}/{bad['offset']} rejected: {bad['status']}"
            )
        ok = decoded.where(F.col("status") == OK)
        values = [f for f in RECORD_FIELDS if f != KEY]
        latest = latest_by_key(ok, KEY, VERSION_ORDER, values + list(VERSION_ORDER))
        table.write_segment(
            latest.select(
                *RECORD_FIELDS,
                F.col("timestamp").alias("_ts"),
                F.col("partition").alias("_partition"),
                F.col("offset").alias("_offset"),
            ),
            segment,
        )
        rejects.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/segment={segment}")
    finally:
        decoded.unpersist()


def ingest_stream(
    stream: DataFrame,
    table: KeyedTable,
    checkpoint: str,
    quarantine_path: str,
    writer: str | None = None,
    raise_on_reject: bool = False,
    after_batch: Callable[[int], None] | None = None,
    processing_time: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Run the ingest of a topic stream into ``table``.

    Without ``processing_time`` the query drains what is available and returns once it
    stopped (raising if a batch failed). ``after_batch`` runs after a batch's writes and
    before Spark commits it.
    """
    writer = writer or writer_name(checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, table, quarantine_path, f"{writer}-{batch_id:012d}", raise_on_reject)
        if after_batch is not None:
            after_batch(batch_id)

    sink = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if query_name:
        sink = sink.queryName(query_name)
    if processing_time is None:
        query = sink.trigger(availableNow=True).start()
        query.awaitTermination()
    else:
        query = sink.trigger(processingTime=processing_time).start()
    return query


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """Rejected messages held in the quarantine, once per position."""
    schema = "topic string, partition int, offset bigint, timestamp timestamp, status string, payload string"
    if not path_exists(spark, quarantine_path):  # nothing quarantined yet
        return spark.createDataFrame([], schema)
    held = spark.read.schema(schema).parquet(quarantine_path)
    return distinct_positions(held.select(*QUARANTINE_COLUMNS))


def replay_quarantine(held: DataFrame, repairs: DataFrame, table: KeyedTable, quarantine_path: str, segment: str) -> None:
    """Upsert quarantined messages whose payload was repaired; the others go to a new quarantine.

    ``held`` comes from ``read_quarantine``; ``repairs`` has the position of a message, its new
    ``value`` and ``repaired_at``, and the latest repair counts. A repaired message keeps its own time
    and position, so it never replaces a newer row, and a second replay changes nothing. The new
    quarantine holds the payload that was tried last.
    """
    latest = latest_by_key(repairs, POSITION, ["repaired_at"], ["value", "repaired_at"])
    value = F.when(F.col("repaired_at").isNotNull(), F.col("value")).otherwise(F.encode("payload", "UTF-8"))
    batch = held.join(latest, list(POSITION), "left").select(*POSITION, "timestamp", value.alias("value"))
    ingest_batch(batch, table, quarantine_path, segment)


def restore_skipped(found: DataFrame, topic: DataFrame, table_of: Callable[[str], KeyedTable], quarantine_path: str) -> None:
    """Bring messages that ingests skipped into their tables, and set those without a usable record aside.

    ``found`` comes from ``operators.coverage.skipped_messages``. Messages keep their time and position, so
    they never replace a newer row, and a second run changes nothing. There is one upsert per ingest.
    """
    wanted = found.where("outcome <> 'superseded'")
    for row in wanted.select("query_id").distinct().collect():
        own = wanted.where(F.col("query_id") == row["query_id"])
        batch = topic.join(own, list(POSITION), "left_semi")
        ingest_batch(batch, table_of(row["query_id"]), quarantine_path, f"skipped-{row['query_id']}", lenient=True)
