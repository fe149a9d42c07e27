"""A topic kept as a folder of Parquet files with the streaming source's envelope.

Later steps do not care whether messages came from Kafka or from files: both give the
columns of ``ENVELOPE_SCHEMA``. ``read_topic_stream(..., kafka_options=...)`` reads a
Kafka topic instead, when the Kafka connector is on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskstream.schema import ENVELOPE_SCHEMA
from taskstream.workspace import is_file, path_exists

# Files that one micro-batch reads at most: what a large cluster holds in memory while it writes both outputs.
BATCH_BYTES = 100 << 30


def read_topic(spark: SparkSession, path: str, file_glob: str | None = None) -> DataFrame:
    """The whole topic folder as a batch."""
    reader = spark.read.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def read_topic_stream(
    spark: SparkSession,
    path: str | None = None,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int = BATCH_BYTES,
    kafka_options: dict[str, str] | None = None,
    nested: bool = False,
) -> DataFrame:
    """The topic as a stream from its first message; ``path`` is its folder, or its only file.

    A checkpoint overrides the start: a restarted query resumes after the last
    committed batch. A backlog is read in micro-batches of ``max_bytes_per_trigger``, or one
    file if that is larger; ``max_files_per_trigger`` sets their number of files instead. For
    Kafka, ``maxOffsetsPerTrigger`` among the options bounds them. With ``nested`` the folder's
    subfolders are read too.
    """
    if kafka_options is not None:
        options = {"startingOffsets": "earliest", **kafka_options}
        return spark.readStream.format("kafka").options(**options).load()
    if is_file(spark, path):  # a stream watches folders
        path, file_glob = path.rsplit("/", 1)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    if nested:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(path)


def _mark_path(checkpoint: str) -> str:
    return checkpoint.rstrip("/") + "-start"


def save_start_mark(spark: SparkSession, path: str, checkpoint: str, file_glob: str | None = None) -> int:
    """Record, beside the checkpoint, the newest file time of the topic folder at first start.

    Returns the saved mark; a restart reads the mark saved earlier, so it neither
    skips messages that arrived while it was down nor shows old ones again.
    """
    mark_dir = _mark_path(checkpoint)
    if path_exists(spark, mark_dir):
        return int(spark.read.schema("mark_ms long").json(mark_dir).first()["mark_ms"])
    files = spark.read.format("binaryFile")
    if file_glob:
        files = files.option("pathGlobFilter", file_glob)
    newest = None
    if path_exists(spark, path):
        newest = files.load(path).agg(F.max(F.unix_millis("modificationTime")).alias("m")).first()["m"]
    mark_ms = 0 if newest is None else int(newest)
    spark.createDataFrame([(mark_ms,)], "mark_ms long").coalesce(1).write.mode("errorifexists").json(mark_dir)
    return mark_ms


def tail_topic_stream(spark: SparkSession, path: str, checkpoint: str, file_glob: str | None = None,
                      kafka_options: dict[str, str] | None = None) -> DataFrame:
    """Only messages that arrive after the query first started ("latest").

    For Kafka this is ``startingOffsets=latest``. A file folder has no such option, so
    the newest file time at first start is saved beside the checkpoint and older files
    are filtered out by their modification time.
    """
    if kafka_options is not None:
        options = {**kafka_options, "startingOffsets": "latest"}
        return spark.readStream.format("kafka").options(**options).load()
    mark_ms = save_start_mark(spark, path, checkpoint, file_glob)
    stream = read_topic_stream(spark, path, file_glob)
    modified = F.col("_metadata.file_modification_time")
    return stream.where(modified > F.timestamp_millis(F.lit(mark_ms))).select(*ENVELOPE_SCHEMA.fieldNames())
