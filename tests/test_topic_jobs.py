"""Topic reports against a plain-Python computation over the same tables."""

import zlib
from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest

from taskstream.operators.numbering import number_in_order
from taskstream.plans import topic_reports
from taskstream.streaming.ingest import RejectedMessageError
from tests import brute


@pytest.fixture(scope="module", params=["odd", "small"])
def tables(request, odd_dir, small_dir):
    d = odd_dir if request.param == "odd" else small_dir
    return d, pq.read_table(f"{d}/topic_messages.parquet").to_pylist()


def rows(job, spark, d):
    return [r.asDict() for r in job(spark, d).collect()]


def test_decode_messages(spark, tables):
    d, topic = tables
    got = {(r["partition"], r["offset"]): r for r in rows(topic_reports.decode_messages, spark, d)}
    want = {(r["partition"], r["offset"]): brute.decode(r["value"]) for r in brute.distinct_messages(topic)}
    assert set(got) == set(want)
    for k, (status, record) in want.items():
        assert got[k]["status"] == status
        assert {f: got[k][f] for f in brute.RECORD_FIELDS} == {f: (record or {}).get(f) for f in brute.RECORD_FIELDS}


def test_the_first_reject_can_be_raised(spark, tables):
    d, topic = tables
    first = min((r["partition"], r["offset"]) for r in topic if brute.decode(r["value"])[0] != "ok")
    with pytest.raises(RejectedMessageError, match="/{}/{} ".format(*first)):
        topic_reports.quarantine_rejects(spark, d, raise_on_reject=True)


def test_rekeyed_topic(spark, tables):
    d, topic = tables
    history = {}
    for r, record in sorted(brute.ok_messages(topic), key=lambda x: brute.version_key(x[0])):
        history.setdefault(zlib.crc32(record["task_id"].encode()) % 6, []).append((r, record["task_id"]))
    want = {
        (r["partition"], r["offset"], key, partition, offset, r["timestamp"], r["value"])
        for partition, own in history.items()
        for offset, (r, key) in enumerate(own)
    }
    got = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in topic_reports.rekey_topic(spark, d).collect()]
    utc = [(*r[:5], r[5].astimezone(timezone.utc), r[6]) for r in got]
    assert len(got) == len(want) and {(*r[:5], brute.us(r[5]), r[6]) for r in utc} == {(*r[:5], brute.us(r[5]), r[6]) for r in want}


def test_numbers_have_no_gaps_in_groups_of_any_size(spark):
    rows = [(None if i % 5 == 0 else i % 3 // 2, i * 37 % 101, "x") for i in range(2000)]
    df = spark.createDataFrame(rows, "kind int, size int, n string").repartition(5)
    found = number_in_order(df, ["kind"], ["size"], "place").collect()
    for kind in {k for k, *_ in rows}:
        own = sorted((r for r in found if r["kind"] == kind), key=lambda r: r["place"])
        assert [r["place"] for r in own] == list(range(len(own)))
        assert [r["size"] for r in own] == sorted(s for k, s, _ in rows if k == kind)


def test_payload_text_keeps_every_row(spark, tables):
    d, topic = tables
    got = Counter((r["partition"], r["offset"], r["value"]) for r in rows(topic_reports.payload_text, spark, d))
    assert got == Counter((r["partition"], r["offset"], brute.text_of(r["value"])) for r in topic)


def test_status_counts_and_rejects(spark, tables):
    d, topic = tables
    decoded = {(r["topic"], r["partition"], r["offset"]): (r, brute.decode(r["value"])[0])
               for r in brute.distinct_messages(topic)}
    counts = {(r["partition"], r["status"]): r["messages"] for r in rows(topic_reports.message_status_counts, spark, d)}
    assert counts == dict(Counter((k[1], s) for k, (_, s) in decoded.items()))
    rejects = rows(topic_reports.quarantine_rejects, spark, d)
    assert {(r["topic"], r["partition"], r["offset"]): r["status"] for r in rejects} == {
        k: s for k, (_, s) in decoded.items() if s != "ok"
    }
    assert len(rejects) == len({(r["topic"], r["partition"], r["offset"]) for r in rejects})
    ok = sum(1 for _, s in decoded.values() if s == "ok")
    assert ok + len(rejects) == len(decoded)


def test_reject_rate_daily(spark, tables):
    d, topic = tables
    got = {r["day"]: r for r in rows(topic_reports.reject_rate_daily, spark, d)}
    per_day = {}
    for r in brute.distinct_messages(topic):
        day = r["timestamp"].date() if r["timestamp"].tzinfo is None else r["timestamp"].astimezone(brute.timezone.utc).date()
        per_day.setdefault(day, Counter())[brute.decode(r["value"])[0]] += 1
    assert set(got) == set(per_day)
    for day, c in per_day.items():
        n = sum(c.values())
        assert got[day]["messages"] == n and got[day]["ok"] == c["ok"]
        assert got[day]["missing_key"] == c["missing_key"] and got[day]["malformed_json"] == c["malformed_json"]
        assert got[day]["reject_rate"] == pytest.approx((n - c["ok"]) / n)


def test_late_messages(spark, tables):
    d, topic = tables
    got = {(r["topic"], r["partition"], r["offset"]): r["lateness_us"] for r in rows(topic_reports.late_messages, spark, d)}
    assert got == brute.late(topic)


def test_key_payload_mismatch(spark, tables):
    d, topic = tables
    got = {(r["partition"], r["offset"]): (r["key_text"], r["payload_task_id"])
           for r in rows(topic_reports.key_payload_mismatch, spark, d)}
    want = {}
    for r in brute.distinct_messages(topic):
        if r["key"] is None:
            continue
        key = brute.text_of(r["key"])
        obj = brute.parse_object(brute.text_of(r["value"]))
        pid = brute.json_text(obj.get("task_id")) if obj is not None else None
        if pid is None or pid != key:
            want[(r["partition"], r["offset"])] = (key, pid)
    assert got == want


def test_top_republished_tasks(spark, tables):
    d, topic = tables
    got = sorted(rows(topic_reports.top_republished_tasks, spark, d), key=lambda r: r["rank"])
    counts = Counter(rec["task_id"] for _, rec in brute.ok_messages(topic))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
    assert [(r["rank"], r["task_id"], r["messages"]) for r in got] == [(i + 1, k, n) for i, (k, n) in enumerate(want)]
    total = sum(counts.values())
    assert all(r["share"] == pytest.approx(r["messages"] / total) for r in got)


def test_daily_distinct_tasks_approx(spark, tables):
    d, topic = tables
    got = {r["day"]: r for r in rows(topic_reports.daily_distinct_tasks_approx, spark, d)}
    per_day = {}
    for r, rec in brute.ok_messages(topic):
        per_day.setdefault(r["timestamp"].date(), []).append(rec["task_id"])
    assert set(got) == set(per_day)
    for day, ids in per_day.items():
        assert got[day]["messages"] == len(ids)
        assert abs(got[day]["approx_tasks"] - len(set(ids))) <= 0.05 * len(set(ids))


def test_payload_size_quantiles(spark, tables):
    d, topic = tables
    for g in rows(topic_reports.payload_size_quantiles, spark, d):
        sizes = [len(r["value"]) for r in brute.distinct_messages(topic)
                 if r["partition"] == g["partition"] and r["value"] is not None]
        assert (g["n"], g["total_bytes"], g["max_bytes"]) == (len(sizes), sum(sizes), max(sizes))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert brute.quantile_ok(sizes, q, g[col])


def _json_type(v):
    if isinstance(v, str):
        return "string"
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    return "array" if isinstance(v, list) else "object"


def test_schema_drift_reports(spark, tables):
    d, topic = tables
    unknown, typed = Counter(), Counter()
    for r in brute.distinct_messages(topic):
        obj = brute.parse_object(brute.text_of(r["value"]))
        if obj is None:
            continue
        unknown.update(k for k in obj if k not in brute.RECORD_FIELDS)
        typed.update((f, _json_type(obj[f])) for f in brute.RECORD_FIELDS if f in obj)
    got = {r["field"]: r["messages"] for r in rows(topic_reports.unknown_payload_fields, spark, d)}
    assert got == dict(unknown)
    got = {(r["field"], r["json_type"]): r["messages"] for r in rows(topic_reports.non_string_field_values, spark, d)}
    assert got == {k: n for k, n in typed.items() if k[1] not in ("string", "null")}


def test_publish_runs(spark, tables):
    d, topic = tables
    runs = brute.runs_of(topic)
    by_run = {}
    for r in brute.distinct_messages(topic):
        by_run.setdefault(runs[(r["topic"], r["partition"], r["offset"])], []).append(r)
    got = sorted(rows(topic_reports.publish_runs, spark, d), key=lambda r: r["run_start"])
    assert len(got) == len(by_run)
    for i, g in enumerate(got, 1):
        msgs = by_run[i]
        tasks = {rec["task_id"] for m in msgs for s, rec in [brute.decode(m["value"])] if s == "ok"}
        assert (g["messages"], g["tasks"]) == (len(msgs), len(tasks))


def test_offset_gaps_and_dedup(spark, tables):
    d, topic = tables
    gaps = {r["partition"]: r for r in rows(topic_reports.offset_gaps, spark, d)}
    for p, g in gaps.items():
        offsets = [r["offset"] for r in topic if r["partition"] == p]
        s = set(offsets)
        assert (g["rows"], g["distinct_offsets"], g["missing"], g["repeated"]) == (
            len(offsets), len(s), max(s) - min(s) + 1 - len(s), len(offsets) - len(s))
    deduped = rows(topic_reports.dedup_topic, spark, d)
    assert len(deduped) == len(brute.distinct_messages(topic))
    assert {(r["partition"], r["offset"]) for r in deduped} == {(r["partition"], r["offset"]) for r in topic}


def test_dedup_is_idempotent(spark, run_dir, small_dir):
    from taskstream.operators.messages import distinct_positions
    from taskstream.sources.topic import read_topic

    once = topic_reports.dedup_topic(spark, small_dir)
    once.write.parquet(f"{run_dir}/once")
    twice = distinct_positions(read_topic(spark, f"{run_dir}/once"))
    assert Counter(map(tuple, twice.collect())) == Counter(map(tuple, once.collect()))


def test_published_offsets_have_no_gaps_and_errors_are_not_absence(spark, run_dir):
    import pytest

    from taskstream.sinks.topic import publish
    from tests.builders import record, records_frame

    records = records_frame(spark, [record(f"T/{i}", prompt="p") for i in range(40)]).repartition(3)
    for _ in range(2):
        publish(records, f"{run_dir}/topic", partitions=3)
    offsets = {}
    for r in spark.read.parquet(f"{run_dir}/topic").collect():
        offsets.setdefault(r["partition"], []).append(r["offset"])
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    assert sum(map(len, offsets.values())) == 80
    spark.sql("select 'x' as v").write.text(f"{run_dir}/broken")
    with pytest.raises(Exception):
        publish(records, f"{run_dir}/broken")
