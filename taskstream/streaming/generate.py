"""Streaming generation: completions for each new or changed prompt, once.

A message changes its task if its prompt differs from that of the message before it in time (by
timestamp, then partition, then offset), or from the stored table's for the first one. Messages may
arrive late, in a later micro-batch than newer ones. So the prompts of all messages are kept, a folder
for each batch, and a batch looks again at the whole history of the tasks that it touches: a late
message is compared with its true predecessor, and so is the message after it. Each change without a
completion gets one. A completion whose message is no change any more stays in its file, and
``read_completions`` leaves it out. However the topic is cut into batches, the same completions are read.

A batch that runs again replaces its own folders and reads only those of earlier batches, so a restart
generates nothing twice.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskstream.operators.generation import GenerationSettings, generate, load_model
from taskstream.operators.keyed import adaptive_buckets, with_previous
from taskstream.operators.messages import ok_messages
from taskstream.schema import KEY
from taskstream.workspace import path_exists

HISTORY_SCHEMA = "task_id string, prompt string, timestamp timestamp, partition int, offset bigint, topic string, batch bigint"
COMPLETION_SCHEMA = (
    "task_id string, topic string, partition int, offset bigint, sequence_index int, generated_text string, error string, batch bigint"
)
ORDER = ("timestamp", "partition", "offset", "topic")
MESSAGE = (KEY, "topic", "partition", "offset")

# The batch that holds the stored table's prompts, before all others.
SEED = -1


def _folder(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch={batch_id}"


def seed_prompt_history(stored: DataFrame, history_path: str) -> None:
    """Start the history of prompts from a table's current ones."""
    nulls = [F.lit(None).cast(t).alias(c) for c, t in zip(ORDER, ("timestamp", "int", "long", "string"), strict=True)]
    stored.select(KEY, "prompt", *nulls).write.mode("overwrite").parquet(_folder(history_path, SEED))


def _batches(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """What batches wrote, up to one of them if given."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    return rows if before is None else rows.where(F.col("batch") < before)


def prompt_changes(history: DataFrame) -> DataFrame:
    """Messages whose prompt differs null-safely from the task's previous one."""
    versions = adaptive_buckets(history.select(KEY, "prompt", *ORDER), KEY, "timestamp")
    seq = with_previous(versions, KEY, ORDER, "prompt", "_bucket")
    previous = F.when(F.col("_has_prev"), F.col("_prev"))
    return seq.where(F.col("offset").isNotNull() & ~F.col("prompt").eqNullSafe(previous)).select(*MESSAGE, "prompt")


def generate_changed_stream(stream: DataFrame, out_path: str, history_path: str, checkpoint: str,
                            settings: GenerationSettings = GenerationSettings(), loader=load_model,
                            available_now: bool = True) -> StreamingQuery:
    """Run changed-prompt generation over a topic stream with a checkpoint."""
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        ok = ok_messages(batch, fields=(KEY, "prompt")).select(KEY, "prompt", *ORDER).distinct().persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ok.write.mode("overwrite").parquet(_folder(history_path, batch_id))
            earlier = _batches(spark, history_path, HISTORY_SCHEMA, batch_id).drop("batch")
            touched = earlier.join(ok.select(KEY).distinct(), KEY, "left_semi").select(ok.columns)
            made = _batches(spark, out_path, COMPLETION_SCHEMA, batch_id).select(*MESSAGE)
            changes = prompt_changes(touched.unionByName(ok)).join(made, list(MESSAGE), "left_anti")
            completions = generate(changes, settings, loader, carry=MESSAGE[1:])
            completions.write.mode("overwrite").parquet(_folder(out_path, batch_id))
        finally:
            ok.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def read_completions(spark: SparkSession, out_path: str, history_path: str) -> DataFrame:
    """Completions written by ``generate_changed_stream`` for messages that are changes by all that is known now."""
    columns = ["task_id", "partition", "offset", "sequence_index", "generated_text", "error"]
    changes = prompt_changes(_batches(spark, history_path, HISTORY_SCHEMA)).select(*MESSAGE)
    return _batches(spark, out_path, COMPLETION_SCHEMA).join(changes, list(MESSAGE), "left_semi").select(*columns)
