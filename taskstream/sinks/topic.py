"""Publishing task records to a topic: one message per record, appended.

Each message carries the record as UTF-8 JSON with nulls written out, keyed by the
task_id, in the partition the key's hash picks. In a file-backed topic, offsets follow the
partition's previous greatest offset without gaps: rows are counted per chunk of the input,
and each chunk numbers its own. It assumes one publisher at a time. Publishing twice appends
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskstream.functions.encode import encode_json
from taskstream.operators.messages import decode_messages, distinct_positions
from taskstream.operators.numbering import number_in_order
from taskstream.schema import ENVELOPE_SCHEMA, KEY, OK, POSITION, RECORD_FIELDS
from taskstream.workspace import path_exists, stage


def _with_offsets(messages: DataFrame, topic_path: str) -> DataFrame:
    """Messages numbered within their topic partition, after those already there."""
    spark = messages.sparkSession
    chunked = messages.select("*", F.spark_partition_id().alias("_chunk"), F.monotonically_increasing_id().alias("_n"))
    chunked = stage(chunked, spark, "publish")
    before = Window.partitionBy("partition").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    counts = chunked.groupBy("partition", "_chunk").count()
    starts = counts.select("partition", "_chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    if path_exists(spark, topic_path):
        existing = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic_path)
        previous = existing.groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
    else:
        previous = spark.createDataFrame([], "partition int, _next long")
    starts = starts.join(previous, "partition", "left")
    within = F.row_number().over(Window.partitionBy("partition", "_chunk").orderBy("_n")) - 1
    offset = F.coalesce("_next", F.lit(0)) + F.col("_start") + F.col("_within")
    return chunked.withColumn("_within", within).join(starts, ["partition", "_chunk"]).withColumn("offset", offset)


def partition_of(key: Column, partitions: int) -> Column:
    """The topic partition of a key: the CRC-32 of its UTF-8 bytes, modulo the number of partitions."""
    return F.pmod(F.crc32(key.cast("binary")), F.lit(partitions)).cast("int")


def envelope(records: DataFrame, topic_name: str, partitions: int, key: str = KEY,
             fields=RECORD_FIELDS) -> DataFrame:
    """Records as topic messages (without offsets): key, value, topic, partition, timestamp."""
    return records.select(
        F.col(key).cast("binary").alias("key"),
        encode_json(fields).alias("value"),
        F.lit(topic_name).alias("topic"),
        partition_of(F.col(key), partitions).alias("partition"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(records: DataFrame, topic_path: str | None, topic_name: str = "code_tasks",
            partitions: int = 6, key: str = KEY, kafka_options: dict[str, str] | None = None) -> None:
    """Append one message per record.

    With ``kafka_options`` the messages go to Kafka (key and value), which assigns
    partitions and offsets itself.
    """
    messages = envelope(records, topic_name, partitions, key)
    if kafka_options is not None:
        messages.select("key", "value").write.format("kafka").options(topic=topic_name, **kafka_options).save()
        return
    out = _with_offsets(messages, topic_path).select(*ENVELOPE_SCHEMA.fieldNames())
    out.write.mode("append").parquet(topic_path)


def rekey(topic: DataFrame, topic_path: str, quarantine_path: str, partitions: int = 6, key: str = KEY) -> None:
    """Write the topic anew with every message keyed by the ``key`` of its payload.

    A key's messages share a partition, in the order of their time, old partition and old offset,
    which is the order in which they win in a keyed table: the new topic ingests into the same table.
    Offsets count from 0 without gaps. Values and times stay as they are, and copies of a message
    are written once. ``source_partition`` and ``source_offset`` keep the old position; readers of the
    envelope pass over them. Messages without a usable key go to the quarantine.
    """
    spark = topic.sparkSession
    decoded = decode_messages(topic, fields=(key,), keep=(*POSITION, "timestamp"))
    # Only positions, times and keys are sorted and numbered; values join them when all are in place.
    messages = stage(distinct_positions(decoded.where(F.col("status") == OK)), spark, "rekeyed")
    keyed = messages.select(
        F.struct(*POSITION).alias("source"),
        F.col(key).cast("binary").alias("key"),
        "topic",
        partition_of(F.col(key), partitions).alias("partition"),
        "timestamp",
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
    )
    order = ["timestamp", "source_partition", "source_offset"]
    placed = number_in_order(keyed, ["topic", "partition"], order, "offset")
    values = topic.select(F.struct(*POSITION).alias("source"), "timestampType", "value")
    whole = values.join(placed.hint("shuffle_hash"), "source").drop("source")
    place = ["topic", "partition", "offset"]
    distinct_positions(whole.repartitionByRange(*place)).sortWithinPartitions(*place).select(
        "key", "value", "topic", "partition", "timestamp", "timestampType", "source_partition", "source_offset", "offset"
    ).write.parquet(topic_path)

    raw = topic.select(*POSITION, F.struct(*POSITION, "timestamp", "timestampType", "value").alias("message"))
    texts = raw.withColumn("value", F.col("message.value"))
    rejects = decode_messages(texts, fields=(key,), keep=(*POSITION, "message"), spread_input=False).where(F.col("status") != OK)
    distinct_positions(rejects).select("message.*", "status").write.parquet(quarantine_path)
