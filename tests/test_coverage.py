"""Delays, skipped messages, trimming of a topic and scores of completions, against plain Python."""

import json
import random
import re
from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taskstream.functions import edit_distance
from taskstream.operators.coverage import ingest_delay_daily, needed_messages, skipped_messages, skipped_ranges
from taskstream.operators.generation import Model
from taskstream.operators.scores import mean_scores, score_sequences
from taskstream.plans import generation_jobs, progress_jobs
from taskstream.sinks.table import KeyedTable
from taskstream.streaming.ingest import read_quarantine, restore_skipped
from tests import brute
from tests.builders import T0, message, record, records_frame, topic_frame


@pytest.fixture(scope="module", params=["odd", "small"])
def tables(request, odd_dir, small_dir):
    d = odd_dir if request.param == "odd" else small_dir
    return d, lambda name: pq.read_table(f"{d}/{name}.parquet").to_pylist()


def position(r):
    return r["topic"], r["partition"], r["offset"]


def offsets_of(text):
    try:
        found = json.loads(text or "null")
    except ValueError:
        return {}
    if not isinstance(found, dict):
        return {}
    return {(t, int(p)): n for t, own in found.items() if isinstance(own, dict) for p, n in own.items()}


def batches_of(rows):
    """(ingest, topic, partition) to the (begin, end, time) of its batches."""
    found = defaultdict(list)
    for r in rows:
        for source in r["sources"] or ():
            begins = offsets_of(source["startOffset"])
            for part, end in offsets_of(source["endOffset"]).items():
                found[r["query_id"], *part].append((begins.get(part), end, brute.us(r["ts"])))
    return found


def task_of(value):
    """The task of a payload's first object, or None if there is none."""
    text = (brute.text_of(value) or "").lstrip(" \t\r\n")
    if text.startswith("{'"):
        text = re.sub(r"'([^']*)'", r'"\1"', text)
    try:
        found, _ = json.JSONDecoder(parse_constant=brute._reject_constant).raw_decode(text)
    except ValueError:
        return None
    return (brute.json_text(found.get("task_id")) or None) if isinstance(found, dict) else None


def skipped_by_hand(progress, topic):
    messages = brute.distinct_messages(topic)
    tasks = {position(r): task_of(r["value"]) for r in messages}
    batches, out = batches_of(progress), {}
    for query in {k[0] for k in batches}:
        latest, skipped = {}, []
        for r in messages:
            own = batches.get((query, r["topic"], r["partition"]), [])
            if r["offset"] >= max((end for _, end, _ in own), default=0):
                continue
            if not any((begin or 0) <= r["offset"] < end for begin, end, _ in own):
                skipped.append(r)
            if task := tasks[position(r)]:
                latest[task] = max(latest.get(task, ()), (*brute.version_key(r), r["topic"]))
        for r in skipped:
            task = tasks[position(r)]
            newest = task and latest[task] == (*brute.version_key(r), r["topic"])
            out[query, *position(r)] = task, "restored" if newest else "superseded" if task else "rejected"
    return out


def outcomes(frame):
    rows = frame.collect()
    found = {(r.query_id, r.topic, r.partition, r.offset): (r.task_id, r.outcome) for r in rows}
    assert len(found) == len(rows)
    return found


def test_ingest_delay_daily(spark, tables):
    d, read = tables
    batches, delays = batches_of(read("ingest_progress")), defaultdict(list)
    for r in brute.distinct_messages(read("topic_messages")):
        for (query, *part), own in batches.items():
            times = [ts for begin, end, ts in own if begin is not None and begin <= r["offset"] < end]
            if times and part == [r["topic"], r["partition"]]:
                sent = brute.us(r["timestamp"])
                delays[query, sent // 86_400_000_000].append(min(times) - sent)
    got = progress_jobs.ingest_delay_daily(spark, d).selectExpr("*", "unix_date(day) as d").collect()
    assert delays and {(r.query_id, r.d): (r.messages, r.max_delay_us) for r in got} == {
        k: (len(v), max(v)) for k, v in delays.items()
    }
    for r in got:
        own = delays[r.query_id, r.d]
        assert brute.quantile_ok(own, 0.5, r.p50_delay_us) and brute.quantile_ok(own, 0.95, r.p95_delay_us)


def test_recover_skipped_messages(spark, tables):
    d, read = tables
    want = skipped_by_hand(read("ingest_progress"), read("topic_messages"))
    assert outcomes(progress_jobs.recover_skipped_messages(spark, d)) == want


def test_trim_topic(spark, tables):
    d, read = tables
    batches, messages = batches_of(read("ingest_progress")), brute.distinct_messages(read("topic_messages"))
    latest = {}
    for r in messages:
        if task := task_of(r["value"]):
            key = r["topic"], task
            latest[key] = max(latest.get(key, ()), (*brute.version_key(r), position(r)))
    newest = {v[-1] for v in latest.values()}
    want = {
        position(r) for r in messages
        if position(r) in newest or any(
            r["offset"] >= max((end for _, end, _ in batches.get((q, r["topic"], r["partition"]), [])), default=0)
            for q in {k[0] for k in batches if k[1] == r["topic"]}
        )
    }
    rows = progress_jobs.trim_topic(spark, d).collect()
    assert len(rows) == len(want) < len(messages) and {position(r) for r in rows} == want
    values = {position(r): r["value"] for r in messages}
    assert all(r.value == values[position(r)] for r in rows)


def progress_frame(spark, batches):
    """Reports of (ingest, start, end) with offsets of partition 0 of one topic."""
    def text(n):
        return None if n is None else json.dumps({"code_tasks": {"0": n}})
    rows = [(q, T0 + timedelta(hours=i), [(text(a), text(b)), ('{"logOffset":1}', '{"logOffset":2}'), (None, None)])
            for i, (q, a, b) in enumerate(batches)]
    return spark.createDataFrame(
        rows, "query_id string, ts timestamp, sources array<struct<startOffset: string, endOffset: string>>"
    )


@pytest.mark.parametrize("batches, want", [
    ([(None, 5), (5, 9)], []),
    ([(3, 5), (5, 9)], [(0, 3)]),
    ([(0, 5), (0, 5), (7, 9), (8, 12), (20, 20)], [(5, 7), (12, 20)]),
    ([(0, 10), (2, 4), (10, 3), (11, 12)], [(10, 11)]),
    ([(4, 4)], [(0, 4)]),
    ([(0, 0)], []),
])
def test_skipped_ranges(spark, batches, want):
    found = skipped_ranges(progress_frame(spark, [("q", *b) for b in batches])).collect()
    assert sorted((r.begin, r.end) for r in found) == want


def test_skipped_messages_reach_the_table_once(spark, run_dir):
    # Payloads made up for this test, one of them broken.
    values = ['{"task_id":"A","prompt":"1"}', "{broken", "{'task_id':'B','prompt':'2'} tail", '{"task_id":"A","prompt":"3"}',
              '{"task_id":"C","prompt":"4"}']
    topic = topic_frame(spark, [message(0, i, v, i) for i, v in enumerate(values)] * 2)
    found = skipped_messages(progress_frame(spark, [("q", 3, 4), ("r", None, 5)]), topic)
    assert outcomes(found) == {
        ("q", "code_tasks", 0, 0): ("A", "superseded"),
        ("q", "code_tasks", 0, 1): (None, "rejected"),
        ("q", "code_tasks", 0, 2): ("B", "restored"),
    }
    table = KeyedTable(spark, f"{run_dir}/table").ensure()
    for _ in range(2):
        restore_skipped(found, topic, {"q": table}.get, f"{run_dir}/q")
        assert [(r.task_id, r.prompt) for r in table.read().collect()] == [("B", "2")]
        assert [r.payload for r in read_quarantine(spark, f"{run_dir}/q").collect()] == ["{broken"]


def test_no_progress_and_no_messages(spark):
    topic, nothing = topic_frame(spark, [message(0, 0, '{"task_id":"A"}'), message(0, 1, '{"task_id":"A"}', 1)]), progress_frame(spark, [("q", 0, 1)]).limit(0)
    assert ingest_delay_daily(nothing, topic).count() == 0 and skipped_messages(nothing, topic).count() == 0
    assert [r.offset for r in needed_messages(nothing, topic).collect()] == [1]
    assert needed_messages(progress_frame(spark, [("q", 0, 1)]), topic_frame(spark, [])).count() == 0


class Fixed(Model):
    def generate(self, prompt, settings, seeds):
        return [prompt + " return é1\n" for _ in seeds]


SETTINGS = "config_id long, model string, do_sample boolean, num_return_sequences int, max_length int, seed int"


def test_scores_of_completions(spark):
    solutions = {"same": "return é1", "near": "return é2", "none": None, "empty": " \n"}
    tasks = [record(k, prompt="def 😀", canonical_solution=v) for k, v in solutions.items()]
    tasks.append(record("unprompted", prompt="", canonical_solution="x"))
    settings = spark.createDataFrame([(1, "m", False, 2, 50, 0)], SETTINGS)
    scores = score_sequences(records_frame(spark, tasks), settings, lambda name: Fixed())
    found = {(r.task_id, r.sequence_index): (r.completion, r.exact_match, r.edit_similarity) for r in scores.collect()}
    text = " return é1\n"
    assert found == {(k, i): v for i in range(2) for k, v in {
        "same": (text, True, 1.0), "near": (text, False, 1 - 1 / 9), "none": (text, None, None),
        "empty": (text, False, 0.0), "unprompted": (None, None, None),
    }.items()}
    mean = mean_scores(scores).first()
    assert mean.scored == 6 and mean.exact_share == pytest.approx(1 / 3)


def test_edit_distances_match_the_whole_table(spark, monkeypatch):
    def plain(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    rng = random.Random(5)
    sizes = [0, 1, 62, 63, 64, 126, 127, 200]
    pairs = [tuple("".join(rng.choices("abé😀", k=rng.choice(sizes))) for _ in "ab") for _ in range(200)]
    pairs += [(a, a[:50] + "x" + a[53:]) for a, _ in pairs]
    wanted = [plain(a, b) for a, b in pairs]
    assert edit_distance.edit_distances(pairs).tolist() == wanted
    monkeypatch.setattr(edit_distance, "MASKS", 500)
    assert edit_distance.edit_distances(pairs).tolist() == wanted
    monkeypatch.setattr(edit_distance, "MAX_SHORTER", 100)  # some by either way
    rows = spark.createDataFrame([*pairs, (None, "a")], "a string, b string")
    assert [r[0] for r in rows.select(edit_distance.edit_distance(F.col("a"), F.col("b"))).collect()] == [*wanted, None]


def test_score_completions(spark, tables):
    d, read = tables
    rows = generation_jobs.score_completions(spark, d).collect()
    wanted = sum(s["num_return_sequences"] for s in read("gen_settings")) * len(read("stored_tasks"))
    assert len({(r.config_id, r.task_id, r.sequence_index) for r in rows}) == len(rows) == wanted
    solutions = {r["task_id"]: r["canonical_solution"] for r in read("stored_tasks")}
    for r in rows:
        scored = r.completion is not None and solutions[r.task_id] is not None
        assert (r.exact_match is not None) == (r.edit_similarity is not None) == scored
        if scored:
            same = r.completion.strip(" \t\r\n") == solutions[r.task_id].strip(" \t\r\n")
            assert r.exact_match == same == (r.edit_similarity == 1)
