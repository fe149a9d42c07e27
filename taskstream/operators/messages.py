"""Decoding topic messages: status, record fields and position.

Copies of a message (a replayed write) share its (topic, partition, offset) and are
identical. Operators that count messages drop copies on a narrow projection (position
and a few small columns), never on whole payloads; operators that keep the latest
version per key need no dropping, as copies cannot change a maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskstream.functions.payload import decode_json, payload_text
from taskstream.operators.keyed import latest_by_key
from taskstream.schema import KEY, OK, POSITION, RECORD_FIELDS

# Order of versions of a task: producer time, then partition, then offset.
VERSION_ORDER = ("timestamp", "partition", "offset")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores when the input arrives in fewer partitions.

    A large input already comes in many splits and is left alone; a few big files with
    one row group each would otherwise be parsed by a few tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def decode_messages(
    topic: DataFrame,
    fields: Sequence[str] = RECORD_FIELDS,
    keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
    keep_text: bool = False,
    spread_input: bool = True,
    lenient: bool = False,
) -> DataFrame:
    """Each message with ``status`` and its decoded record fields (null unless decodable).

    ``fields`` may be narrowed (say to ``task_id``) when only some are needed: the JSON
    reader then skips the others without building them. ``spread_input`` False keeps the
    input's partitioning, for inputs known to be a handful of rows. ``lenient`` also takes
    single-quoted strings and ignores text after the object.
    """
    source = spread(topic) if spread_input else topic
    texts = source.select(*keep, payload_text(F.col("value")).alias("value"))
    return decode_json(texts, "value", fields=fields, key=KEY, keep=keep, keep_text=keep_text,
                       lenient=lenient)


def distinct_positions(df: DataFrame) -> DataFrame:
    """Drop copies of a message: one row per (topic, partition, offset)."""
    return df.dropDuplicates(list(POSITION))


def ok_messages(topic: DataFrame, fields: Sequence[str] = RECORD_FIELDS,
                keep: Sequence[str] = ("topic", "partition", "offset", "timestamp")) -> DataFrame:
    """Decodable messages with a usable key."""
    return decode_messages(topic, fields=fields, keep=keep).where(F.col("status") == OK)


def latest_records(topic: DataFrame, fields: Sequence[str] = RECORD_FIELDS) -> DataFrame:
    """Per task_id, the record of its latest ok message plus that message's version."""
    ok = ok_messages(topic, fields=fields)
    columns = [f for f in fields if f != KEY] + list(VERSION_ORDER)
    return latest_by_key(ok, KEY, VERSION_ORDER, columns)


def rejected_messages(topic: DataFrame) -> DataFrame:
    """Messages that cannot become a table row, once per position, with status and text."""
    decoded = decode_messages(topic, fields=(KEY,), keep=("topic", "partition", "offset", "timestamp"),
                              keep_text=True)
    rejects = decoded.where(F.col("status") != OK).select(
        "topic", "partition", "offset", "timestamp", "status", F.col("value").alias("payload")
    )
    return distinct_positions(rejects)
