"""Schemas shared by every job: the task record, the topic envelope and the keyed table."""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen fields of a task record, in record order. All are nullable strings.
RECORD_FIELDS: tuple[str, ...] = (
    "task_id",
    "prompt",
    "declaration",
    "canonical_solution",
    "buggy_solution",
    "bug_type",
    "failure_symptoms",
    "entry_point",
    "import_",
    "test_setup",
    "test",
    "example_test",
    "signature",
    "docstring",
    "instruction",
)

KEY = "task_id"

# Record fields other than the key, in record order.
VALUE_FIELDS: tuple[str, ...] = tuple(f for f in RECORD_FIELDS if f != KEY)

RECORD_SCHEMA = T.StructType([T.StructField(f, T.StringType(), True) for f in RECORD_FIELDS])

# Record field -> the dataset column it is read from, where the names differ.
DATASET_RENAMES: dict[str, str] = {"import_": "import"}

# Record fields that may be absent from a dataset; an absent column takes this value,
# while a present column keeps its nulls.
ABSENT_DEFAULTS: dict[str, str] = {"import_": "", "test_setup": ""}

# The envelope of a topic message, as the Kafka source presents it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

POSITION = ("topic", "partition", "offset")

# Decoding status of a message.
OK = "ok"
EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
MISSING_KEY = "missing_key"
STATUSES: tuple[str, ...] = (OK, MALFORMED_JSON, EMPTY_PAYLOAD, MISSING_KEY)

# Version columns stored beside each keyed-table row. A row with a greater
# (_ts, _partition, _offset) replaces one with a smaller; nulls sort first, so rows
# imported without a message position lose to any message.
VERSION_FIELDS: tuple[str, ...] = ("_ts", "_partition", "_offset")

TABLE_FILE_SCHEMA = T.StructType(
    list(RECORD_SCHEMA.fields)
    + [
        T.StructField("_ts", T.TimestampType(), True),
        T.StructField("_partition", T.IntegerType(), True),
        T.StructField("_offset", T.LongType(), True),
    ]
)

PROGRESS_DURATION_FIELDS = (
    "addBatch",
    "getBatch",
    "latestOffset",
    "queryPlanning",
    "triggerExecution",
    "walCommit",
)
