"""Keyed-table jobs and task-version audits against a plain-Python computation."""

from collections import Counter
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from taskstream.operators.records import conform
from taskstream.plans import dataset_jobs, table_jobs
from taskstream.schema import RECORD_FIELDS
from taskstream.sinks.table import KeyedTable, ensure_namespace
from tests import brute
from tests.builders import record, records_frame


@pytest.fixture(scope="module", params=["odd", "small"])
def tables(request, odd_dir, small_dir):
    d = odd_dir if request.param == "odd" else small_dir
    def read(name):
        return pq.read_table(f"{d}/{name}.parquet").to_pylist()

    return d, read("topic_messages"), read("stored_tasks"), read("task_items")


def as_table(df):
    return {r["task_id"]: {f: r[f] for f in RECORD_FIELDS} for r in df.collect()}


def conformed_item(i):
    return {f: (i["import"] if f == "import_" else "" if f == "test_setup" else i[f]) for f in RECORD_FIELDS}


def test_rebuild_and_as_of(spark, tables):
    d, topic, stored, _ = tables
    assert as_table(table_jobs.rebuild_table_from_topic(spark, d)) == brute.latest_ok(topic)
    at = datetime(2026, 5, 1, tzinfo=timezone.utc)
    early = [r for r in topic if brute.us(r["timestamp"]) <= brute.us(at)]
    assert as_table(table_jobs.table_as_of(spark, d)) == brute.table_after(early, stored)


def test_compact_table(spark, tables):
    d, topic, stored, _ = tables
    want = brute.table_after(topic, stored)
    versions = Counter(rec["task_id"] for _, rec in brute.ok_messages(topic)) + Counter(s["task_id"] for s in stored)
    got = {r["task_id"]: r for r in table_jobs.compact_table(spark, d).collect()}
    assert {k: {f: r[f] for f in RECORD_FIELDS} for k, r in got.items()} == want
    assert {k: r["versions"] for k, r in got.items()} == dict(versions)


def test_merge_preview(spark, tables):
    d, topic, stored, _ = tables
    current = {s["task_id"]: s for s in stored}
    want = {}
    for k, rec in brute.latest_ok(topic).items():
        if k not in current:
            want[k] = ("insert", [])
        else:
            changed = [f for f in brute.VALUE_FIELDS if rec[f] != current[k][f]]
            want[k] = ("update" if changed else "unchanged", changed)
    got = {r["task_id"]: (r["action"], list(r["changed_fields"])) for r in table_jobs.merge_preview(spark, d).collect()}
    assert got == want


def _sequences(topic):
    per_task = {}
    for r, rec in sorted(brute.ok_messages(topic), key=lambda x: brute.version_key(x[0])):
        per_task.setdefault(rec["task_id"], []).append((r, rec))
    return per_task


def test_version_history_and_activity(spark, tables):
    d, topic, stored, _ = tables
    current = {s["task_id"]: {f: s[f] for f in RECORD_FIELDS} for s in stored}
    history = {(r["task_id"], r["version"]): r for r in table_jobs.task_version_history(spark, d).collect()}
    activity = {r["task_id"]: r for r in table_jobs.task_activity(spark, d).collect()}
    per_task = _sequences(topic)
    assert len(history) == sum(len(s) for s in per_task.values())
    assert set(activity) == set(per_task)
    for k, seq in per_task.items():
        prev, changes = current.get(k), 0
        for i, (r, rec) in enumerate(seq, 1):
            got = history[(k, i)]
            assert (got["partition"], got["offset"]) == (r["partition"], r["offset"])
            assert list(got["changed"]) == [f for f in brute.VALUE_FIELDS if rec[f] != (prev or {}).get(f)]
            changes += prev is None or prev != rec
            prev = rec
        a = activity[k]
        assert (a["messages"], a["changes"]) == (len(seq), changes)
        assert a["partitions"] == len({r["partition"] for r, _ in seq})


def test_growth_by_run(spark, tables):
    d, topic, stored, _ = tables
    runs = brute.runs_of(topic)
    by_run = {}
    for r in brute.distinct_messages(topic):
        by_run.setdefault(runs[(r["topic"], r["partition"], r["offset"])], []).append(r)
    table = {s["task_id"]: {f: s[f] for f in RECORD_FIELDS} for s in stored}
    got = sorted(table_jobs.growth_by_run(spark, d).collect(), key=lambda r: r["run"])
    assert [g["run"] for g in got] == list(range(1, len(by_run) + 1))
    for g in got:
        latest = {}
        for r in by_run[g["run"]]:
            status, rec = brute.decode(r["value"])
            if status == "ok" and (rec["task_id"] not in latest or brute.version_key(r) > brute.version_key(latest[rec["task_id"]][0])):
                latest[rec["task_id"]] = (r, rec)
        inserted = sum(1 for k in latest if k not in table)
        updated = sum(1 for k, (_, rec) in latest.items() if k in table and table[k] != rec)
        table.update({k: rec for k, (_, rec) in latest.items()})
        assert (g["inserted"], g["updated"], g["table_rows"]) == (inserted, updated, len(table))


def test_items_table_reconcile(spark, tables):
    d, topic, stored, items = tables
    table = brute.table_after(topic, stored)
    chosen = [i for i in items if i["language"] == "python" and i["split"] == "test" and i["task_id"] not in (None, "")]
    want = {}
    for i in chosen:
        k = i["task_id"]
        if k not in table:
            want[k] = "missing"
        elif table[k] == conformed_item(i) or want.get(k) == "same":
            want[k] = "same"
        else:
            want[k] = "different"
    got = {r["task_id"]: r["state"] for r in table_jobs.items_table_reconcile(spark, d).collect()}
    assert got == want


def test_batch_upsert(spark, tables):
    d, _, stored, items = tables
    chosen = [i for i in items if i["language"] == "python" and i["split"] == "test" and i["task_id"] not in (None, "")]
    got = as_table(table_jobs.batch_upsert(spark, d))
    current = {s["task_id"]: {f: s[f] for f in RECORD_FIELDS} for s in stored}
    assert set(got) == set(current) | {i["task_id"] for i in chosen}
    for k, row in got.items():
        candidates = [conformed_item(i) for i in chosen if i["task_id"] == k]
        assert row in candidates if candidates else row == current[k]


def test_upsert_twice_equals_once_and_untouched_rows_stay(spark, run_dir):
    table = KeyedTable(spark, run_dir).ensure()
    base = [record("A", prompt="a0"), record("B", prompt="b0", bug_type="x")]
    table.import_rows(records_frame(spark, base))
    # Made-up batch: a replacement with nulls, an insert, a conflicting pair, an unusable key.
    batch = records_frame(spark, [
        record("B", prompt=None), record("C", prompt="c1"),
        record("D", prompt="d1"), record("D", prompt="d2"), record("", prompt="skip"),
    ])
    table.upsert(batch)
    once = as_table(table.read())
    table.upsert(batch)
    assert as_table(table.read()) == once
    assert once["A"] == base[0]
    assert once["B"] == record("B")
    assert once["D"]["prompt"] in ("d1", "d2") and "" not in once


def test_ensure_keeps_rows_and_catalog_sees_new_segments(spark, run_dir):
    ensure_namespace(spark, "tests_ns")
    ensure_namespace(spark, "tests_ns")
    assert [d.name for d in spark.catalog.listDatabases()].count("tests_ns") == 1
    table = KeyedTable(spark, run_dir, "tests_ns.tasks").ensure()
    table.import_rows(records_frame(spark, [record("A", prompt="a")]))
    assert set(as_table(table.read())) == {"A"}
    KeyedTable(spark, run_dir, "tests_ns.tasks").ensure()
    table.upsert(records_frame(spark, [record("B", prompt="b")]))
    assert set(as_table(table.read())) == {"A", "B"}
    spark.sql("DROP TABLE tests_ns.tasks")


def test_first_prompts_order_and_empty_table(spark, run_dir):
    from taskstream.operators.records import first_prompts

    made = records_frame(spark, [record(k, prompt=k) for k in ["python/1", "Go/1", "C++/5", "Python/2"]])
    assert [r["task_id"] for r in first_prompts(made, 3).collect()] == ["C++/5", "Go/1", "Python/2"]
    assert first_prompts(made.limit(0), 1).collect() == []


def test_conform_absent_versus_null_and_missing_field(spark):
    items = spark.createDataFrame(
        [("T/1", "p", None, "x")],
        "task_id string, prompt string, import string, meta string",
    )
    with pytest.raises(ValueError, match="declaration"):
        conform(items)
    full = items
    for f in RECORD_FIELDS:
        if f not in ("task_id", "prompt", "import_", "test_setup"):
            full = full.withColumn(f, F.lit(f))
    row = conform(full).first().asDict()
    assert list(row) == list(RECORD_FIELDS)
    assert row["import_"] is None and row["test_setup"] == ""
    without_import = conform(full.drop("import")).first()
    assert without_import["import_"] == ""


def test_dataset_profiles(spark, tables):
    d, _, _, items = tables
    got = {(r["language"], r["split"]): r for r in dataset_jobs.dataset_split_counts(spark, d).collect()}
    groups = {}
    for i in items:
        groups.setdefault((i["language"], i["split"]), []).append(i)
    assert set(got) == set(groups)
    for k, rows in groups.items():
        assert got[k]["items"] == len(rows)
        assert got[k]["tasks"] == len({i["task_id"] for i in rows if i["task_id"] is not None})
        assert got[k]["missing_import"] == sum(1 for i in rows if i["import"] is None)
    assert dataset_jobs.encode_decode_roundtrip(spark, d).collect() == []


def test_task_id_conflicts_on_made_up_items(spark):
    from taskstream.operators.profiles import task_id_conflicts

    base = {f: "v" for f in RECORD_FIELDS if f not in ("task_id", "import_", "test_setup")}
    # Made-up items: case and white-space variants, a dotted capital I, a conflicting copy.
    rows = [
        dict(base, task_id="Python/1"), dict(base, task_id="python/1 "), dict(base, task_id="İD/1"),
        dict(base, task_id="id/1"), dict(base, task_id="Go/2"), dict(base, task_id="Go/2", prompt="other"),
        dict(base, task_id="Go/3"), dict(base, task_id="Go/3"),
    ]
    columns = [c for c in rows[0]] + ["import"]
    df = spark.createDataFrame([tuple(r[c] for c in columns[:-1]) + (None,) for r in rows], ", ".join(f"`{c}` string" for c in columns))
    got = {r["normal_id"]: (list(r["spellings"]), r["records"], r["rows"]) for r in task_id_conflicts(df).collect()}
    assert got == {
        "python/1": (["Python/1", "python/1 "], 2, 2),
        "id/1": (["id/1", "İD/1"], 2, 2),
        "go/2": (["Go/2"], 2, 2),
    }


def test_stale_stored_tasks_and_field_change_counts(spark, tables):
    d, topic, stored, _ = tables
    touched = {rec["task_id"] for _, rec in brute.ok_messages(topic)}
    got = {r["task_id"] for r in table_jobs.stale_stored_tasks(spark, d).collect()}
    assert got == {s["task_id"] for s in stored} - touched
    current = {s["task_id"]: {f: s[f] for f in RECORD_FIELDS} for s in stored}
    changes, tasks, total = Counter(), {}, 0
    for k, seq in _sequences(topic).items():
        prev = current.get(k)
        for _, rec in seq:
            total += 1
            for f in brute.VALUE_FIELDS:
                if rec[f] != (prev or {}).get(f):
                    changes[f] += 1
                    tasks.setdefault(f, set()).add(k)
            prev = rec
    got = {r["field"]: (r["changes"], r["tasks"], r["versions"]) for r in table_jobs.field_change_counts(spark, d).collect()}
    assert got == {f: (n, len(tasks[f]), total) for f, n in changes.items()}


def test_flatten_expands_a_decoded_struct(spark):
    from taskstream.operators.records import flatten

    df = spark.createDataFrame([("p0", ("a", "b"))], "pos string, data struct<task_id:string,prompt:string>")
    assert flatten(df, "data", keep=("pos",)).collect()[0].asDict() == {"pos": "p0", "task_id": "a", "prompt": "b"}


def test_daily_ingest_twice_doubles_topic_and_keeps_table(spark, run_dir, small_dir):
    from taskstream.sources.topic import read_topic

    first = {tuple(r) for r in dataset_jobs.daily_ingest(spark, small_dir, run_dir=run_dir).collect()}
    topic_once = read_topic(spark, f"{run_dir}/topic").count()
    second = {tuple(r) for r in dataset_jobs.daily_ingest(spark, small_dir, run_dir=run_dir, table_name="daily.tasks").collect()}
    assert spark.catalog.tableExists("daily.tasks") and spark.table("daily.tasks").select("task_id").distinct().count() == len(second)
    published = read_topic(spark, f"{run_dir}/topic")
    assert second == first
    assert published.count() == 2 * topic_once
    positions = published.select("partition", "offset").collect()
    assert len(set(positions)) == len(positions)


def test_a_retried_upsert_leaves_later_writes_in_force(spark, run_dir):
    table = KeyedTable(spark, f"{run_dir}/table").ensure()
    for segment, prompt in (("s1", "old"), ("s2", "new"), ("s1", "old")):
        table.upsert(records_frame(spark, [record("A", prompt=prompt)]), segment=segment)
    assert [r["prompt"] for r in table.read().collect()] == ["new"]
