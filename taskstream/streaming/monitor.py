"""Watching a topic stream: raw tail, bounded batch previews, archives and batch counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskstream.functions.payload import payload_text
from taskstream.operators.messages import decode_messages
from taskstream.schema import KEY, POSITION
from taskstream.workspace import path_exists


def raw_payloads(stream: DataFrame) -> DataFrame:
    """Position and payload text of each message, with no JSON parsing."""
    return stream.select("partition", "offset", payload_text(F.col("value")).alias("value"))


def _run(writer, checkpoint: str | None, available_now: bool) -> StreamingQuery:
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def tail(stream: DataFrame, sink: str = "console", checkpoint: str | None = None,
         path: str | None = None, query_name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Show the raw payload text of new messages as they arrive.

    ``sink`` is ``console`` for watching, ``memory`` (with ``query_name``) for tests, or
    a file format such as ``parquet`` with ``path``, which keeps what was shown.
    """
    writer = raw_payloads(stream).writeStream.outputMode("append").format(sink)
    if sink == "memory":
        writer = writer.queryName(query_name or "tail")
    elif sink != "console":
        writer = writer.option("path", path)
    return _run(writer, checkpoint, available_now)


def preview_batch(batch: DataFrame, n: int) -> DataFrame:
    """The first ``n`` distinct messages of a batch by (partition, offset), decoded.

    Only positions are deduplicated and ranked; the ``n`` chosen positions (at most
    ``n`` small rows) come back to the driver and select their messages with a literal
    predicate, so no batch is ever gathered whole.
    """
    chosen = (
        batch.select(*POSITION).distinct().orderBy("partition", "offset", "topic").limit(n).collect()
    )
    if not chosen:
        return decode_messages(batch.limit(0), fields=(KEY, "prompt"), keep=("partition", "offset")).select(
            "partition", "offset", KEY, "prompt"
        )
    picked = F.lit(False)
    for row in chosen:
        picked = picked | (
            (F.col("topic") == F.lit(row["topic"])) & (F.col("partition") == F.lit(row["partition"]))
            & (F.col("offset") == F.lit(row["offset"]))
        )
    # Copies are dropped with a map-side-reduced shuffle; at most n rows remain, which are
    # then ordered in one partition.
    rows = batch.where(picked).dropDuplicates(list(POSITION)).coalesce(1)
    decoded = decode_messages(rows, fields=(KEY, "prompt"), keep=("partition", "offset"), spread_input=False)
    return decoded.select("partition", "offset", KEY, "prompt").sortWithinPartitions("partition", "offset")


def preview_batches(stream: DataFrame, callback: Callable[[DataFrame, int], None], n: int = 5,
                    checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Hand each micro-batch's bounded preview and its batch id to ``callback``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        callback(preview_batch(batch, n), batch_id)

    return _run(stream.writeStream.foreachBatch(process), checkpoint, available_now)


class ArchiveConflictError(RuntimeError):
    """An archive folder already written under another checkpoint."""


def archive_json(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Archive raw payload text as JSON-lines files, exactly once per message.

    The file sink and its checkpoint are a pair: with a new checkpoint over an old
    output folder the sink would silently skip batch ids it has seen, so that
    combination is refused.
    """
    spark = stream.sparkSession
    if path_exists(spark, f"{path.rstrip('/')}/_spark_metadata") and not path_exists(
        spark, f"{checkpoint.rstrip('/')}/offsets"
    ):
        raise ArchiveConflictError(
            f"{path} already holds an archive written under another checkpoint; use that "
            "checkpoint or a new folder"
        )
    payloads = stream.select(payload_text(F.col("value")).alias("value"))
    writer = payloads.writeStream.format("json").outputMode("append").option("path", path)
    return _run(writer, checkpoint, available_now)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Payloads archived by ``archive_json``; the sink's log lists only committed files."""
    return spark.read.schema("value string").json(path)


def count_batches(stream: DataFrame, counts: dict[int, int], checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Count the rows of each micro-batch into ``counts`` (batch id -> rows).

    The count is the only read of a batch, and it is taken before the batch commits, so a run of
    any number of batches loses none.
    """

    def count(batch: DataFrame, batch_id: int) -> None:
        counts[batch_id] = batch.count()

    return _run(stream.writeStream.foreachBatch(count), checkpoint, available_now)


def batch_counts_frame(spark: SparkSession, counts: dict[int, int]) -> DataFrame:
    """Per-batch row counts as a table, one row per micro-batch."""
    return spark.createDataFrame(sorted(counts.items()), "batch_id long, rows long")
