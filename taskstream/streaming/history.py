"""A complete record of what streaming queries did, batch by batch."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from taskstream.sources.progress import PROGRESS_SCHEMA, progress_rows
from taskstream.workspace import path_exists

STATUS_FIELDS = [
    T.StructField("rows_delivered", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("data_available", T.BooleanType()),
    T.StructField("trigger_active", T.BooleanType()),
]
HISTORY_SCHEMA = T.StructType([*PROGRESS_SCHEMA.fields, *STATUS_FIELDS])


class ProgressHistory(StreamingQueryListener):
    """Writes every progress event of a session's queries to a folder while they run.

    A query itself remembers only its last events (100 by default). Events are written ``every`` at
    a time, so memory doesn't grow with the run, and the rest when the history is closed or read::

        with ProgressHistory(spark, folder) as history:
            query = ingest_stream(...)
        history.read().where(F.col("run_id") == query.runId)

    The columns are those of progress reports, and the query's status in each batch where
    ``watch_batches`` noted it (else null). If the driver is lost, so are the events not yet written.
    """

    def __init__(self, spark: SparkSession, folder: str, every: int = 100):
        self.spark, self.folder, self.every = spark, folder, every
        self.waiting: list[tuple] = []
        self.noted: dict[tuple[str, int], tuple] = {}
        self.running: set[str] = set()
        self.changed = threading.Condition(threading.RLock())

    def __enter__(self) -> ProgressHistory:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.flush()
        self.spark.streams.removeListener(self)

    def note(self, run_id: str, batch_id: int, rows: int, status: dict) -> None:
        """Keep a query's status until the event of the batch comes."""
        self.noted[run_id, batch_id] = rows, status["message"], status["isDataAvailable"], status["isTriggerActive"]

    def onQueryStarted(self, event) -> None:
        with self.changed:
            self.running.add(str(event.runId))

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        status = self.noted.pop((str(progress.runId), progress.batchId), (None,) * len(STATUS_FIELDS))
        with self.changed:
            self.waiting += [(*row, *status) for row in progress_rows([progress])]
            if len(self.waiting) >= self.every:
                self._write()

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        with self.changed:
            self.running.discard(str(event.runId))
            self.changed.notify_all()

    def _write(self) -> None:
        if self.waiting:
            events = self.spark.createDataFrame(self.waiting, HISTORY_SCHEMA)
            events.coalesce(1).write.mode("append").parquet(self.folder)
            self.waiting = []

    def flush(self, timeout: float = 60) -> None:
        """Write all events so far. Those of a stopped query may still be on their way, and are awaited."""

        def arrived() -> bool:
            return self.running <= {str(q.runId) for q in self.spark.streams.active}

        with self.changed:
            if not self.changed.wait_for(arrived, timeout):
                raise TimeoutError(f"the last events of a stopped query didn't come within {timeout} seconds")
            self._write()

    def read(self) -> DataFrame:
        """All events so far, one row each."""
        self.flush()
        if not path_exists(self.spark, self.folder):
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(self.folder)


def watch_batches(stream: DataFrame, history: ProgressHistory, process: Callable[[DataFrame, int], None] | None = None,
                  checkpoint: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Run a stream and note its rows and the query's status in every micro-batch.

    ``process`` gets each batch and its id. The batch is persisted for it, so it's read once and its
    rows count once, whatever is done with them. Without ``process`` the count is all that happens.
    """
    streams, name = stream.sparkSession.streams, f"watch-{uuid.uuid4().hex[:12]}"

    def run(batch: DataFrame, batch_id: int) -> None:
        if process is not None:
            batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = batch.count()
            if process is not None:
                process(batch, batch_id)
        finally:
            if process is not None:
                batch.unpersist()
        query = next(q for q in streams.active if q.name == name)
        history.note(str(query.runId), batch_id, rows, query.status)

    writer = stream.writeStream.foreachBatch(run).queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
