"""Progress events of streaming queries as a table."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from taskstream.schema import PROGRESS_DURATION_FIELDS

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("num_input_rows", T.LongType()),
        T.StructField("input_rows_per_second", T.DoubleType()),
        T.StructField("processed_rows_per_second", T.DoubleType()),
        T.StructField(
            "duration_ms",
            T.StructType([T.StructField(f, T.LongType()) for f in PROGRESS_DURATION_FIELDS]),
        ),
        T.StructField(
            "sources",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("description", T.StringType()),
                        T.StructField("startOffset", T.StringType()),
                        T.StructField("endOffset", T.StringType()),
                        T.StructField("numInputRows", T.LongType()),
                    ]
                )
            ),
        ),
    ]
)


def read_progress_reports(spark: SparkSession, path: str) -> DataFrame:
    """Progress events stored as Parquet."""
    return spark.read.parquet(path)


def _offset_text(value) -> str | None:
    if value is None:
        return None
    return value if isinstance(value, str) else json.dumps(value, separators=(",", ":"))


def progress_rows(progress_events) -> list[tuple]:
    """Rows of ``PROGRESS_SCHEMA`` from ``StreamingQueryProgress`` objects or their JSON dicts."""
    from datetime import datetime, timezone

    rows = []
    for p in progress_events:
        d = p if isinstance(p, dict) else json.loads(p.json)
        ts = datetime.strptime(d["timestamp"], "%Y-%m-%dT%H:%M:%S.%fZ").replace(tzinfo=timezone.utc)
        durations = d.get("durationMs") or {}
        rows.append(
            (
                d["id"],
                d["runId"],
                d.get("name"),
                int(d["batchId"]),
                ts,
                int(d.get("numInputRows") or 0),
                d.get("inputRowsPerSecond"),
                d.get("processedRowsPerSecond"),
                tuple(durations.get(f) for f in PROGRESS_DURATION_FIELDS),
                [
                    (s.get("description"), _offset_text(s.get("startOffset")),
                     _offset_text(s.get("endOffset")), s.get("numInputRows"))
                    for s in d.get("sources", [])
                ],
            )
        )
    return rows


def progress_frame(spark: SparkSession, progress_events) -> DataFrame:
    """A query's progress events (``query.recentProgress``) in the progress-report layout.

    A query keeps only its last events; ``streaming.history.ProgressHistory`` keeps all of them.
    """
    return spark.createDataFrame(progress_rows(progress_events), PROGRESS_SCHEMA)
