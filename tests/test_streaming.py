"""Streaming ingest, recovery and monitoring over topic folders written by the tests."""

import json
from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taskstream.operators import numbering
from taskstream.plans import inputs, stream_jobs
from taskstream.plans.table_jobs import stored_table
from taskstream.schema import RECORD_FIELDS
from taskstream.sources.topic import read_topic_stream, tail_topic_stream
from taskstream.sinks import topic as topic_sink
from taskstream.sinks.topic import rekey
from taskstream.streaming.history import ProgressHistory, watch_batches
from taskstream.streaming.ingest import RejectedMessageError, ingest_stream, read_quarantine
from taskstream.streaming.monitor import (
    ArchiveConflictError,
    archive_json,
    batch_counts_frame,
    count_batches,
    preview_batches,
    read_archive,
    tail,
)
from taskstream.workspace import stage
from tests import brute
from tests.builders import message, record, records_frame, topic_frame

CUT = datetime(2026, 5, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def odd_rows(odd_dir):
    return (pq.read_table(f"{odd_dir}/topic_messages.parquet").to_pylist(),
            pq.read_table(f"{odd_dir}/stored_tasks.parquet").to_pylist())


def as_table(df):
    return {r["task_id"]: {f: r[f] for f in RECORD_FIELDS} for r in df.collect()}


def test_ingest_does_not_depend_on_batch_boundaries(spark, run_dir, odd_dir, odd_rows):
    topic, stored = odd_rows
    inputs.topic(spark, odd_dir).repartition(5).write.parquet(f"{run_dir}/topic")
    table = stored_table(spark, odd_dir)
    query = ingest_stream(read_topic_stream(spark, f"{run_dir}/topic", max_files_per_trigger=1), table,
                          f"{run_dir}/checkpoint", f"{run_dir}/quarantine")
    assert len(query.recentProgress) >= 5
    assert as_table(table.read()) == brute.table_after(topic, stored)
    rejects = read_quarantine(spark, f"{run_dir}/quarantine").collect()
    want = {(r["partition"], r["offset"]) for r in brute.distinct_messages(topic) if brute.decode(r["value"])[0] != "ok"}
    assert sorted((r["partition"], r["offset"]) for r in rejects) == sorted(want)


def test_whole_topic_ingest_matches(spark, odd_dir, odd_rows):
    topic, stored = odd_rows
    assert as_table(stream_jobs.ingest_topic(spark, odd_dir)) == brute.table_after(topic, stored)


class Boom(RuntimeError):
    pass


def test_replayed_batch_changes_nothing(spark, run_dir, odd_dir, odd_rows):
    topic, stored = odd_rows
    source = inputs.topic(spark, odd_dir)
    table = stored_table(spark, odd_dir)
    log, failed = [], []

    def after_batch(batch_id):
        log.append(batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise Boom("fail after the write, before the commit")

    def run():
        ingest_stream(read_topic_stream(spark, f"{run_dir}/topic"), table, f"{run_dir}/checkpoint",
                      f"{run_dir}/quarantine", after_batch=after_batch)

    cuts = [datetime(2026, 4, 1, tzinfo=timezone.utc), datetime(2026, 5, 15, tzinfo=timezone.utc)]
    ts = F.col("timestamp")
    for condition in [ts < F.lit(cuts[0]), (ts >= F.lit(cuts[0])) & (ts < F.lit(cuts[1])), ts >= F.lit(cuts[1])]:
        source.where(condition).write.mode("append").parquet(f"{run_dir}/topic")
        try:
            run()
        except Exception:
            assert failed
            run()
    assert log == [0, 1, 1, 2]
    assert as_table(table.read()) == brute.table_after(topic, stored)
    rejects = [(r["partition"], r["offset"]) for r in read_quarantine(spark, f"{run_dir}/quarantine").collect()]
    assert len(rejects) == len(set(rejects))
    held = spark.read.parquet(f"{run_dir}/quarantine").select("partition", "offset").collect()
    assert len(held) == len(set(held))


def test_resume_reads_each_message_once(spark, run_dir, odd_dir, odd_rows):
    topic, stored = odd_rows
    source = inputs.topic(spark, odd_dir)
    table = stored_table(spark, odd_dir)
    read = []
    for condition in [F.col("timestamp") < F.lit(CUT), F.col("timestamp") >= F.lit(CUT), None]:
        if condition is not None:
            source.where(condition).write.mode("append").parquet(f"{run_dir}/topic")
        q = ingest_stream(read_topic_stream(spark, f"{run_dir}/topic"), table, f"{run_dir}/checkpoint",
                          f"{run_dir}/quarantine")
        read.append(sum(p.numInputRows for p in q.recentProgress))
    early = sum(1 for r in topic if brute.us(r["timestamp"]) < brute.us(CUT))
    assert read == [early, len(topic) - early, 0]
    assert as_table(table.read()) == brute.table_after(topic, stored)


def test_raise_on_reject_writes_nothing(spark, run_dir, odd_dir):
    inputs.topic(spark, odd_dir).write.parquet(f"{run_dir}/topic")
    table = stored_table(spark, odd_dir)
    before = as_table(table.read())
    with pytest.raises(Exception, match="rejected"):
        ingest_stream(read_topic_stream(spark, f"{run_dir}/topic"), table, f"{run_dir}/checkpoint",
                      f"{run_dir}/quarantine", raise_on_reject=True)
    assert as_table(table.read()) == before
    assert RejectedMessageError.__name__ == "RejectedMessageError"


def test_tail_shows_only_later_messages(spark, run_dir, odd_dir, odd_rows):
    topic, _ = odd_rows
    source = inputs.topic(spark, odd_dir)
    source.where(F.col("timestamp") < F.lit(CUT)).write.parquet(f"{run_dir}/topic")
    shown = []
    for step in range(3):
        if step == 1:
            source.where(F.col("timestamp") >= F.lit(CUT)).write.mode("append").parquet(f"{run_dir}/topic")
        stream = tail_topic_stream(spark, f"{run_dir}/topic", f"{run_dir}/checkpoint")
        tail(stream, sink="parquet", path=f"{run_dir}/shown", checkpoint=f"{run_dir}/checkpoint")
        shown.append(spark.read.schema("partition int, offset bigint, value string").parquet(f"{run_dir}/shown").count())
    late = [r for r in topic if brute.us(r["timestamp"]) >= brute.us(CUT)]
    assert shown == [0, len(late), len(late)]
    rows = spark.read.parquet(f"{run_dir}/shown").collect()
    assert Counter((r["partition"], r["offset"], r["value"]) for r in rows) == Counter(
        (r["partition"], r["offset"], brute.text_of(r["value"])) for r in late)


def test_tail_to_memory_sink(spark, run_dir, odd_dir):
    inputs.topic(spark, odd_dir).where(F.col("timestamp") < F.lit(CUT)).write.parquet(f"{run_dir}/topic")
    mark_only = tail_topic_stream(spark, f"{run_dir}/topic", f"{run_dir}/checkpoint")
    tail(mark_only, sink="memory", query_name="tail_before")
    inputs.topic(spark, odd_dir).where(F.col("timestamp") >= F.lit(CUT)).write.mode("append").parquet(f"{run_dir}/topic")
    tail(tail_topic_stream(spark, f"{run_dir}/topic", f"{run_dir}/checkpoint"), sink="memory", query_name="tail_after")
    assert spark.table("tail_before").count() == 0
    assert spark.table("tail_after").count() == inputs.topic(spark, odd_dir).where(F.col("timestamp") >= F.lit(CUT)).count()


def test_archive_round_trip_and_refusal(spark, run_dir, odd_dir, odd_rows):
    topic, _ = odd_rows
    inputs.topic(spark, odd_dir).write.parquet(f"{run_dir}/topic")
    stream = read_topic_stream(spark, f"{run_dir}/topic")
    archive_json(stream, f"{run_dir}/archive", f"{run_dir}/checkpoint")
    archive_json(read_topic_stream(spark, f"{run_dir}/topic"), f"{run_dir}/archive", f"{run_dir}/checkpoint")
    got = Counter(r["value"] for r in read_archive(spark, f"{run_dir}/archive").collect())
    assert got == Counter(brute.text_of(r["value"]) for r in topic)
    with pytest.raises(ArchiveConflictError):
        archive_json(read_topic_stream(spark, f"{run_dir}/topic"), f"{run_dir}/archive", f"{run_dir}/other")


def test_batch_counts_and_previews(spark, run_dir, odd_dir, odd_rows):
    topic, _ = odd_rows
    source = inputs.topic(spark, odd_dir)
    halves = [F.col("timestamp") < F.lit(CUT), F.col("timestamp") >= F.lit(CUT)]
    previews, counted = {}, {}

    def keep(preview, batch_id):
        previews[batch_id] = preview.collect()

    for i, condition in enumerate(halves):
        source.where(condition).write.mode("append").parquet(f"{run_dir}/topic")
        count_batches(read_topic_stream(spark, f"{run_dir}/topic"), counted, f"{run_dir}/counts")
        preview_batches(read_topic_stream(spark, f"{run_dir}/topic"), keep, 4, f"{run_dir}/previews")
    early = [r for r in topic if brute.us(r["timestamp"]) < brute.us(CUT)]
    counts = [tuple(r) for r in batch_counts_frame(spark, counted).collect()]
    assert counts == [(0, len(early)), (1, len(topic) - len(early))]
    first = sorted({(r["partition"], r["offset"]) for r in brute.distinct_messages(early)})[:4]
    assert [(r["partition"], r["offset"]) for r in previews[0]] == first


def test_hourly_counts(spark, odd_dir, odd_rows):
    topic, _ = odd_rows
    want = Counter()
    for r in brute.distinct_messages(topic):
        want[brute.us(r["timestamp"]) // brute.HOUR_US] += 1
    got = {brute.us(r["window_start"]) // brute.HOUR_US: r["messages"]
           for r in stream_jobs.hourly_message_counts(spark, odd_dir).collect()}
    assert got == dict(want)


def test_topic_table_may_be_a_folder_of_files(spark, run_dir):
    rows = [message(0, i, "{}", minutes=25 * i) for i in range(9)]
    topic_frame(spark, rows + rows[:2]).repartition(4).write.parquet(f"{run_dir}/topic_messages.parquet")
    assert stream_jobs.topic_stream(spark, run_dir).isStreaming
    got = {r["window_start"].hour: r["messages"] for r in stream_jobs.hourly_message_counts(spark, run_dir).collect()}
    assert got == {3: 3, 4: 2, 5: 3, 6: 1}
    assert stream_jobs.archive_raw_payloads(spark, run_dir).count() == 11


def test_hourly_counts_of_an_empty_topic(spark, run_dir):
    (topic := topic_frame(spark, [])).write.parquet(f"{run_dir}/topic_messages.parquet")
    assert topic.isEmpty() and stream_jobs.hourly_message_counts(spark, run_dir).isEmpty()


def test_history_holds_every_event_of_every_run(spark, run_dir, odd_dir):
    inputs.topic(spark, odd_dir).repartition(7).write.parquet(f"{run_dir}/topic")
    total = spark.read.parquet(f"{run_dir}/topic").count()
    with ProgressHistory(spark, f"{run_dir}/history", every=3) as history:
        assert history.read().count() == 0
        stream = read_topic_stream(spark, f"{run_dir}/topic", max_files_per_trigger=1)
        ingested = ingest_stream(stream, stored_table(spark, odd_dir), f"{run_dir}/checkpoint", f"{run_dir}/quarantine", query_name="ingest")
        # The batch is used twice and still counts once.
        watched = watch_batches(stream, history, lambda batch, _: [batch.count(), batch.distinct().count()], f"{run_dir}/watched")
    events = history.read().collect()
    for query in (ingested, watched):
        own = sorted((r for r in events if r["run_id"] == str(query.runId)), key=lambda r: r["batch_id"])
        assert [r["batch_id"] for r in own] == list(range(7)) and all(r["sources"] for r in own)
        if query is ingested:
            assert {r["name"] for r in own} == {"ingest"} and {r["message"] for r in own} == {None}
            assert sum(r["num_input_rows"] for r in own) == total
        else:
            assert sum(r["rows_delivered"] for r in own) == total
            assert all(r["message"] and r["trigger_active"] for r in own)


def test_a_backlog_is_read_in_bounded_batches(spark, run_dir, odd_dir, odd_rows):
    topic, stored = odd_rows
    inputs.topic(spark, odd_dir).repartition(6).write.parquet(f"{run_dir}/topic")
    table = stored_table(spark, odd_dir)
    stream = read_topic_stream(spark, f"{run_dir}/topic", max_bytes_per_trigger=1)
    query = ingest_stream(stream, table, f"{run_dir}/checkpoint", f"{run_dir}/quarantine")
    assert len(query.recentProgress) == 6
    assert as_table(table.read()) == brute.table_after(topic, stored)


def test_a_rekeyed_topic_ingests_into_the_same_table(spark, run_dir, odd_dir, odd_rows):
    topic, stored = odd_rows
    rekey(inputs.topic(spark, odd_dir), f"{run_dir}/topic", f"{run_dir}/rejects")
    table = stored_table(spark, odd_dir)
    ingest_stream(read_topic_stream(spark, f"{run_dir}/topic"), table, f"{run_dir}/checkpoint", f"{run_dir}/quarantine")
    assert as_table(table.read()) == brute.table_after(topic, stored)
    rejected = {(r["partition"], r["offset"]) for r in spark.read.parquet(f"{run_dir}/rejects").collect()}
    assert rejected == {(r["partition"], r["offset"]) for r in brute.distinct_messages(topic) if brute.decode(r["value"])[0] != "ok"}


def test_rekeying_writes_each_value_once(spark, run_dir, monkeypatch):
    staged = []
    for module in (topic_sink, numbering):
        monkeypatch.setattr(module, "stage", lambda df, *args: staged.append(df.columns) or stage(df, *args))
    rows = [message(i % 2, i, f'{{"task_id":"{i % 5}"}}' if i % 9 else "{", minutes=-i) for i in range(60)]
    rekey(topic_frame(spark, rows + rows[:20]), f"{run_dir}/topic", f"{run_dir}/rejects")
    assert staged and not any("value" in columns or "message" in columns for columns in staged)
    written = spark.read.parquet(f"{run_dir}/topic").collect()
    assert sorted(r["source_offset"] for r in written) == [i for i in range(60) if i % 9]
    assert all(json.loads(r["value"])["task_id"].encode() == r["key"] for r in written)
    assert spark.read.parquet(f"{run_dir}/rejects").count() == 7


def test_changed_prompt_generation(spark, odd_dir, odd_rows):
    topic, stored = odd_rows
    previous = {s["task_id"]: s["prompt"] for s in stored}
    changes = set()
    for r, rec in sorted(brute.ok_messages(topic), key=lambda x: brute.version_key(x[0])):
        k = rec["task_id"]
        if rec["prompt"] != previous.get(k):
            changes.add((k, r["partition"], r["offset"], rec["prompt"]))
        previous[k] = rec["prompt"]
    rows = stream_jobs.stream_generate_changed_tasks(spark, odd_dir).collect()
    assert {(r["task_id"], r["partition"], r["offset"]) for r in rows} == {c[:3] for c in changes}
    prompt = {c[:3]: c[3] for c in changes}
    for r in rows:
        p = prompt[(r["task_id"], r["partition"], r["offset"])]
        if p in (None, ""):
            assert r["generated_text"] is None and r["error"]
        else:
            assert r["error"] is None and r["generated_text"].startswith(p)


def test_changed_prompts_across_batches(spark, run_dir, odd_dir, odd_rows):
    from taskstream.operators.generation import GenerationSettings, load_stand_in
    from taskstream.streaming.generate import generate_changed_stream, read_completions, seed_prompt_history

    topic, stored = odd_rows
    previous = {s["task_id"]: s["prompt"] for s in stored}
    want = set()
    for r, rec in sorted(brute.ok_messages(topic), key=lambda x: brute.version_key(x[0])):
        if rec["prompt"] != previous.get(rec["task_id"]):
            want.add((rec["task_id"], r["partition"], r["offset"]))
        previous[rec["task_id"]] = rec["prompt"]
    seed_prompt_history(inputs.stored(spark, odd_dir), f"{run_dir}/history")
    source = inputs.topic(spark, odd_dir)
    settings = GenerationSettings(model="prompt-echo", max_length=20)
    for condition in [F.col("timestamp") < F.lit(CUT), F.col("timestamp") >= F.lit(CUT), None]:
        if condition is not None:
            source.where(condition).write.mode("append").parquet(f"{run_dir}/topic")
        generate_changed_stream(read_topic_stream(spark, f"{run_dir}/topic"), f"{run_dir}/out", f"{run_dir}/history",
                                f"{run_dir}/checkpoint", settings, load_stand_in)
    rows = read_completions(spark, f"{run_dir}/out", f"{run_dir}/history").collect()
    assert {(r["task_id"], r["partition"], r["offset"]) for r in rows} == want
    assert len(rows) == len(want)


def test_late_messages_change_what_they_would_have_changed_in_time(spark, run_dir):
    from taskstream.operators.generation import GenerationSettings, load_stand_in
    from taskstream.streaming.generate import generate_changed_stream, read_completions, seed_prompt_history

    def sent(offset, prompt, task="A"):
        return message(0, offset, json.dumps({"task_id": task, "prompt": prompt}), minutes=offset)

    # In order: A goes x, y, y, x, x and B goes x, x; the stored prompt of A is x.
    rows = [sent(0, "x"), sent(1, "y"), sent(2, "y"), sent(3, "x"), sent(4, "x"), sent(5, "x", "B"), sent(6, "x", "B")]
    seed_prompt_history(records_frame(spark, [record("A", prompt="x")]), f"{run_dir}/history")
    made = []
    for batch in [(2, 4, 6), (1, 3, 5), (0, 2)]:
        topic_frame(spark, [rows[i] for i in batch]).write.mode("append").parquet(f"{run_dir}/topic")
        generate_changed_stream(read_topic_stream(spark, f"{run_dir}/topic"), f"{run_dir}/out", f"{run_dir}/history",
                                f"{run_dir}/checkpoint", GenerationSettings(max_length=20), load_stand_in)
        made.append(sorted(r.offset for r in read_completions(spark, f"{run_dir}/out", f"{run_dir}/history").collect()))
    assert made == [[2, 4, 6], [1, 3, 5], [1, 3, 5]]
    ever = [r.offset for r in spark.read.parquet(f"{run_dir}/out").collect()]
    assert sorted(ever) == [1, 2, 3, 4, 5, 6]  # nothing was generated twice


def test_console_tail_runs(spark, run_dir, odd_dir, capfd):
    inputs.topic(spark, odd_dir).limit(3).write.parquet(f"{run_dir}/topic")
    query = tail(read_topic_stream(spark, f"{run_dir}/topic"), sink="console", checkpoint=f"{run_dir}/checkpoint")
    assert query.lastProgress["numInputRows"] == 3
