"""How far streaming ingests lag behind their topics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTITION = ("topic", "partition")


def end_offsets(progress: DataFrame) -> DataFrame:
    """Per batch and topic that a query names in its end offsets, the next offset of each partition.

    Sources whose end offset isn't of the form {"topic": {"partition": offset}} are ignored.
    """
    ends = progress.select("query_id", F.explode("sources").alias("source")).select(
        "query_id", F.from_json("source.endOffset", "map<string, map<string, bigint>>").alias("ends")
    )
    return ends.select("query_id", F.explode("ends").alias("topic", "offsets")).where("offsets is not null")


def partition_lag(progress: DataFrame, topic: DataFrame) -> DataFrame:
    """Messages that each query has still to read, per partition of the topics that it reads.

    A partition without a committed offset is pending as a whole. Copies of a message count once.
    Only pending messages are joined to a query, so the cost follows the backlog.
    """
    ends = end_offsets(progress)
    readers = ends.select("query_id", "topic").distinct()
    committed = (
        ends.select("query_id", "topic", F.explode("offsets").alias("partition", "next"))
        .withColumn("partition", F.col("partition").try_cast("int"))
        .groupBy("query_id", *PARTITION)
        .agg(F.max("next").alias("committed_offset"))
    )
    positions = topic.select(*PARTITION, "offset", "timestamp").distinct()
    watched = readers.join(topic.select(*PARTITION).distinct(), "topic").join(
        committed, ["query_id", *PARTITION], "left"
    )
    left, message = watched.alias("w"), positions.alias("m")
    unread = F.col("w.committed_offset").isNull() | (F.col("m.offset") >= F.col("w.committed_offset"))
    same = (F.col("w.topic") == F.col("m.topic")) & (F.col("w.partition") == F.col("m.partition"))
    pending = (
        message.join(left, same & unread)
        .groupBy("w.query_id", "w.topic", "w.partition")
        .agg(F.count("*").alias("pending"), F.min("m.timestamp").alias("oldest_pending"))
    )
    return watched.join(pending, ["query_id", *PARTITION], "left").select(
        "query_id", *PARTITION, "committed_offset", F.coalesce("pending", F.lit(0)).alias("pending"), "oldest_pending"
    )
