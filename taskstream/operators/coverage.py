"""Which messages of a topic each streaming ingest has read, skipped or still needs.

Progress reports say what a batch read: a source over topics has start and end offsets of the form
``{"topic": {"partition": offset}}``. Other sources are ignored. Offsets start at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskstream.operators.keyed import latest_by_key
from taskstream.operators.lag import PARTITION, end_offsets
from taskstream.operators.messages import VERSION_ORDER, decode_messages, distinct_positions
from taskstream.schema import KEY, OK, POSITION
from taskstream.workspace import stage

INGEST_PARTITION = ("query_id", *PARTITION)

# Offsets in a cell: ranges and messages meet by the cell that holds them, then by offset.
CELL = 256


def read_ranges(progress: DataFrame) -> DataFrame:
    """Per batch and partition, the offsets it read: ``begin`` up to, not including, ``end``.

    ``begin`` is null where the batch started from the earliest message.
    """
    offsets = "map<string, map<string, bigint>>"
    batches = progress.select("query_id", "ts", F.explode("sources").alias("source")).select(
        "query_id", "ts",
        F.from_json("source.startOffset", offsets).alias("begins"),
        F.from_json("source.endOffset", offsets).alias("ends"),
    )
    topics = batches.select(
        "query_id", "ts", F.explode("ends").alias("topic", "ends"), F.try_element_at("begins", "topic").alias("begins")
    )
    return (
        topics.select("query_id", "ts", "topic", "begins", F.explode("ends").alias("name", "end"))
        .select(
            "query_id", "topic", F.col("name").try_cast("int").alias("partition"),
            F.try_element_at("begins", "name").alias("begin"), "end", "ts",
        )
        .where("partition is not null and end is not null")
        .distinct()
    )


def messages_in(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each message once per range that holds it, with the other columns of the range."""
    spans = messages.groupBy(*PARTITION).agg(F.min("offset").alias("_least"), F.max("offset").alias("_most"))
    first, last = F.greatest("begin", "_least"), F.least(F.col("end") - 1, "_most")
    cells = F.sequence(F.floor(first / CELL), F.floor(last / CELL))
    placed = ranges.join(spans, list(PARTITION)).where(first <= last).withColumn("_cell", F.explode(cells))
    return (
        messages.withColumn("_cell", F.floor(F.col("offset") / CELL))
        .join(placed, [*PARTITION, "_cell"])
        .where("offset >= begin and offset < end")
        .drop("_cell", "_least", "_most", "begin", "end")
    )


def ingest_delay_daily(progress: DataFrame, topic: DataFrame) -> DataFrame:
    """Per ingest and UTC day of message time, how long messages waited until a batch read them.

    Of several batches that read a message, the first counts. Batches that started from the earliest
    message are left out, as they read an old backlog. Quantiles are delays that occur.
    """
    messages = topic.select(*POSITION, "timestamp").distinct()
    reads = messages_in(messages, read_ranges(progress).where("begin is not null"))
    first = reads.groupBy("query_id", *POSITION, "timestamp").agg(F.min("ts").alias("ts"))
    delays = first.select(
        "query_id",
        F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int")).alias("day"),
        (F.unix_micros("ts") - F.unix_micros("timestamp")).alias("delay"),
    )
    days = delays.groupBy("query_id", "day").agg(
        F.count("*").alias("messages"),
        F.percentile_approx("delay", [0.5, 0.95], 10_000).alias("quantiles"),
        F.max("delay").alias("max_delay_us"),
    )
    return days.select(
        "query_id", "day", "messages", F.col("quantiles")[0].alias("p50_delay_us"),
        F.col("quantiles")[1].alias("p95_delay_us"), "max_delay_us",
    )


def reached_offsets(progress: DataFrame) -> DataFrame:
    """Per ingest and partition, the greatest offset that any batch ended at."""
    return read_ranges(progress).groupBy(*INGEST_PARTITION).agg(F.max("end").alias("reached"))


def skipped_ranges(progress: DataFrame) -> DataFrame:
    """Offsets below the end of an ingest that none of its batches read.

    Every range opens at its begin and closes at its end. Where one batch begins at another's end the two
    cancel out in the sum, so only the edges of gaps and overlaps are left to be sorted.
    """
    ranges = read_ranges(progress).withColumn("begin", F.coalesce("begin", F.lit(0))).where("begin < end")
    ranges = ranges.select(*INGEST_PARTITION, "begin", "end").distinct()
    # One range before the first offset and one after the last, so that gaps at both ends show.
    frame = F.explode(F.array(
        F.struct(F.lit(-1).cast("long").alias("begin"), F.lit(0).cast("long").alias("end")),
        F.struct(F.col("reached").alias("begin"), (F.col("reached") + 1).alias("end")),
    ))
    outer = reached_offsets(progress).select(*INGEST_PARTITION, frame.alias("r")).select(*INGEST_PARTITION, "r.*")
    edge = F.explode(F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("opened")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("opened")),
    ))
    edges = (
        ranges.unionByName(outer).select(*INGEST_PARTITION, edge.alias("e"))
        .groupBy(*INGEST_PARTITION, F.col("e.at").alias("begin"))
        .agg(F.sum("e.opened").alias("opened"))
        .where("opened <> 0")
    )
    along = Window.partitionBy(*INGEST_PARTITION).orderBy("begin")
    return (
        edges.withColumn("open", F.sum("opened").over(along)).withColumn("end", F.lead("begin").over(along))
        .where("open = 0 and end is not null")
        .select(*INGEST_PARTITION, "begin", "end")
    )


def skipped_messages(progress: DataFrame, topic: DataFrame) -> DataFrame:
    """Messages that an ingest moved past without reading, and what becomes of each in its table.

    ``outcome`` is ``rejected`` for a message without a usable record, ``restored`` for the latest version of
    its task among all that the ingest read or skipped, else ``superseded``.
    """
    spark = topic.sparkSession
    keys = decode_messages(topic, fields=(KEY,), keep=(*POSITION, "timestamp"), lenient=True)
    keys = stage(keys.distinct(), spark, "message-keys")
    skipped = stage(messages_in(keys, skipped_ranges(progress)), spark, "skipped")
    version = F.struct(*VERSION_ORDER, "topic")
    tasks = skipped.where(F.col("status") == OK).select("query_id", KEY).distinct()
    ends = reached_offsets(progress).join(skipped.select("query_id").distinct(), "query_id", "left_semi")
    latest = (
        keys.where(F.col("status") == OK)
        .join(stage(ends, spark, "reached"), list(PARTITION)).where("offset < reached")
        .groupBy("query_id", KEY).agg(F.max(version).alias("latest"))
        .join(tasks, ["query_id", KEY], "left_semi")
    )
    outcome = (
        F.when(F.col("status") != OK, "rejected").when(F.col("latest") == version, "restored").otherwise("superseded")
    )
    return skipped.join(stage(latest, spark, "latest"), ["query_id", KEY], "left").select(
        "query_id", *POSITION, F.when(F.col("status") == OK, F.col(KEY)).alias(KEY), outcome.alias("outcome")
    )


def needed_messages(progress: DataFrame, topic: DataFrame) -> DataFrame:
    """The messages that an ingest has still to read, and the latest version of every task of a topic.

    New and resumed ingests end with the same table as on the whole topic. An ingest that doesn't name a
    partition has read nothing of it; a topic that no ingest reads keeps its latest versions only.
    """
    readers = end_offsets(progress).select("query_id", "topic").distinct().groupBy("topic").agg(F.count("*").alias("readers"))
    passed = reached_offsets(progress).groupBy(*PARTITION).agg(
        F.count("*").alias("at_work"), F.min("reached").alias("passed")
    )
    marked = topic.join(readers, "topic", "left").join(passed, list(PARTITION), "left")
    unread = F.col("readers").isNotNull() & (
        F.col("passed").isNull() | (F.col("at_work") < F.col("readers")) | (F.col("offset") >= F.col("passed"))
    )
    keys = decode_messages(topic, fields=(KEY,), keep=(*POSITION, "timestamp"), lenient=True).where(F.col("status") == OK)
    latest = latest_by_key(keys, ("topic", KEY), VERSION_ORDER, ("partition", "offset")).select(*POSITION)
    old = marked.where(~unread).select(topic.columns).join(latest, list(POSITION), "left_semi")
    return distinct_positions(marked.where(unread).select(topic.columns).unionByName(old.select(topic.columns)))
