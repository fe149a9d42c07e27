"""Small topic and table rows built by tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

from taskstream.schema import ENVELOPE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA

T0 = datetime(2026, 3, 2, 3, 0, tzinfo=timezone.utc)


def message(partition: int, offset: int, value, minutes: float = 0.0, key: str | None = None,
            topic: str = "code_tasks") -> tuple:
    if isinstance(value, str):
        value = value.encode("utf-8")
    return (
        None if key is None else key.encode("utf-8"),
        value,
        topic,
        partition,
        offset,
        T0 + timedelta(minutes=minutes),
        0,
    )


def topic_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def record(task_id, **values) -> dict:
    out = {f: None for f in RECORD_FIELDS}
    out["task_id"] = task_id
    out.update(values)
    return out


def records_frame(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[f] for f in RECORD_FIELDS) for r in records], RECORD_SCHEMA)
