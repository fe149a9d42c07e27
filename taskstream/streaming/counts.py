"""Streaming message counts per hour of producer time.

Copies of a message are dropped with streaming deduplication on its position, whose
state lives in the checkpoint; there is no watermark, so late messages are counted in
their own hour however late they arrive. Each micro-batch writes the windows it
updated to its own folder; the final count of a window is the one from the latest
batch that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskstream.operators.keyed import latest_by_key
from taskstream.schema import POSITION
from taskstream.workspace import path_exists


def hourly_counts_stream(stream: DataFrame, out_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Run the hourly count of a topic stream, writing each batch's updated windows."""
    messages = stream.select(*POSITION, "timestamp").dropDuplicates(list(POSITION))
    counts = messages.groupBy(F.window("timestamp", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "messages",
            F.lit(batch_id).cast("long").alias("batch_id"),
        ).write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch={batch_id:012d}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest count of every hour window written by ``hourly_counts_stream``; none for an empty topic."""
    schema = "window_start timestamp, window_end timestamp, messages long, batch_id long"
    written = path_exists(spark, out_path)  # a stream without messages runs no batch
    updates = spark.read.schema(schema).parquet(out_path) if written else spark.createDataFrame([], schema)
    latest = latest_by_key(updates, "window_start", ["batch_id"], ["window_end", "messages"])
    return latest.select("window_start", "window_end", "messages")
