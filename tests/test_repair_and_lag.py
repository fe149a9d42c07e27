"""Quarantine replay, publishing of changed items and partition lag, against plain Python."""

import json

import pyarrow.parquet as pq
import pytest

from taskstream.operators.lag import partition_lag
from taskstream.operators.records import conform
from taskstream.operators.versions import items_to_publish
from taskstream.plans import dataset_jobs, progress_jobs, stream_jobs
from taskstream.schema import RECORD_FIELDS
from taskstream.sinks.table import KeyedTable
from taskstream.sources.dataset import select_items
from taskstream.streaming.ingest import ingest_batch, read_quarantine, replay_quarantine
from tests import brute
from tests.builders import T0, message, record, records_frame, topic_frame


@pytest.fixture(scope="module", params=["odd", "small"])
def tables(request, odd_dir, small_dir):
    d = odd_dir if request.param == "odd" else small_dir
    return d, lambda name: pq.read_table(f"{d}/{name}.parquet").to_pylist()


def position(r):
    return r["topic"], r["partition"], r["offset"]


def records_of(rows):
    return {r["task_id"]: tuple(r[f] for f in RECORD_FIELDS) for r in rows}


def test_quarantine_replay(spark, tables):
    d, read = tables
    repairs = {}
    for r in sorted(read("repaired_messages"), key=lambda r: r["repaired_at"]):
        repairs[position(r)] = r["value"]
    topic = [
        r if brute.decode(r["value"])[0] == "ok" else {**r, "value": repairs.get(position(r), r["value"])}
        for r in read("topic_messages")
    ]
    got = stream_jobs.quarantine_replay(spark, d).collect()
    want = brute.table_after(topic, read("stored_tasks"))
    assert len(got) == len(want)
    assert records_of(got) == {k: tuple(v[f] for f in RECORD_FIELDS) for k, v in want.items()}


def test_replay_keeps_newer_rows_and_unrepaired_messages(spark, run_dir):
    # Broken payloads made up for this test.
    rows = [message(0, 0, "{broken", 0), message(0, 1, "{broken too", 1), message(0, 2, '{"task_id":"A","prompt":"new"}', 2)]
    table = KeyedTable(spark, f"{run_dir}/table").ensure()
    ingest_batch(topic_frame(spark, rows), table, f"{run_dir}/q", "first")
    repairs = spark.createDataFrame(
        [("code_tasks", 0, 0, b'{"task_id":"A","prompt":"old"}', T0)],
        "topic string, partition int, offset long, value binary, repaired_at timestamp",
    )
    for n in range(2):
        replay_quarantine(read_quarantine(spark, f"{run_dir}/q"), repairs, table, f"{run_dir}/left{n}", f"replay{n}")
        assert [(r.task_id, r.prompt) for r in table.read().collect()] == [("A", "new")]
        assert [(r.offset, r.payload) for r in read_quarantine(spark, f"{run_dir}/left{n}").collect()] == [(1, "{broken too")]


def test_publish_changed_items(spark, tables):
    d, read = tables
    held = brute.table_after(read("topic_messages"), read("stored_tasks"))
    items = {}
    chosen = select_items(spark.read.parquet(f"{d}/task_items.parquet"), "python", "test")
    for r in conform(chosen).collect():
        items.setdefault(r.task_id, set()).add(tuple(r))
    got = dataset_jobs.publish_changed_items(spark, d).collect()
    current = {k for k, v in held.items() if tuple(v[f] for f in RECORD_FIELDS) in items.get(k, ())}
    assert len({r.task_id for r in got}) == len(got)
    assert {r.task_id for r in got} == {k for k in items if k and k not in current}
    for r in got:
        sent = json.loads(r.payload)
        assert list(sent) == list(RECORD_FIELDS) and tuple(sent.values()) in items[r.task_id]


def test_an_item_equal_to_its_row_is_not_published(spark):
    table = records_frame(spark, [record("A", prompt="x"), record("B", prompt="x")])
    chosen = records_frame(spark, [record("A", prompt="x"), record("A", prompt="y"), record("B"), record("C")])
    assert {r.task_id for r in items_to_publish(chosen, table).collect()} == {"B", "C"}


def test_topic_partition_lag(spark, tables):
    d, read = tables
    committed, topics = {}, set()
    for r in read("ingest_progress"):
        for source in r["sources"] or ():
            try:
                end = json.loads(source["endOffset"] or "null")
            except ValueError:
                continue
            if isinstance(end, dict) and all(isinstance(v, dict) for v in end.values()):
                for topic, offsets in end.items():
                    topics.add((r["query_id"], topic))
                    for p, n in offsets.items():
                        key = r["query_id"], topic, int(p)
                        committed[key] = max(n, committed.get(key, n))
    messages = {position(r): r["timestamp"] for r in read("topic_messages")}
    want = {}
    for query, topic in topics:
        for p in {k[1] for k in messages if k[0] == topic}:
            start = committed.get((query, topic, p))
            left = {k: t for k, t in messages.items() if k[:2] == (topic, p) and (start is None or k[2] >= start)}
            want[query, topic, p] = start, len(left), brute.us(min(left.values())) if left else None
    frame = progress_jobs.topic_partition_lag(spark, d).selectExpr("*", "unix_micros(oldest_pending) as us")
    got = {(r.query_id, r.topic, r.partition): (r.committed_offset, r.pending, r.us) for r in frame.collect()}
    assert want and got == want


def test_lag_of_a_partition_never_read(spark):
    progress = spark.createDataFrame(
        [("q", [('{"code_tasks":{"0":1}}',), ('{"logOffset":0}',), (None,), ("7",)])],
        "query_id string, sources array<struct<endOffset: string>>",
    )
    rows = [message(0, 0, "a"), message(1, 5, "b"), message(1, 5, "b"), message(0, 0, "c", topic="other")]
    got = {r.partition: (r.committed_offset, r.pending) for r in partition_lag(progress, topic_frame(spark, rows)).collect()}
    assert got == {0: (1, 0), 1: (None, 1)}
