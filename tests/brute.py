"""Plain-Python statements of what the jobs compute, for comparison in tests.

Written row by row with the standard ``json`` module and no Spark, so a test can set
a job's result beside an independent computation over the same rows.
"""

from __future__ import annotations

import json
import math
import re
from collections import defaultdict
from datetime import datetime, timezone

RECORD_FIELDS = (
    "task_id", "prompt", "declaration", "canonical_solution", "buggy_solution", "bug_type",
    "failure_symptoms", "entry_point", "import_", "test_setup", "test", "example_test",
    "signature", "docstring", "instruction",
)
VALUE_FIELDS = RECORD_FIELDS[1:]
HOUR_US = 3_600_000_000


def _reject_constant(name):
    raise ValueError(f"not RFC 8259: {name}")


def text_of(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def json_text(value) -> str | None:
    """A decoded JSON value as record text: strings as they are, others as compact JSON."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def parse_object(text: str | None):
    """The object a text holds if it is exactly one RFC 8259 JSON object, else None."""
    if text is None:
        return None
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decode(value: bytes | None):
    """(status, record dict or None) of one payload."""
    text = text_of(value)
    if text is None or text.strip() == "":
        return "empty_payload", None
    obj = parse_object(text)
    if obj is None:
        return "malformed_json", None
    record = {f: json_text(obj.get(f)) for f in RECORD_FIELDS}
    if record["task_id"] is None or record["task_id"] == "":
        return "missing_key", record
    return "ok", record


def us(ts: datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    delta = ts - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def distinct_messages(rows):
    """One row per (topic, partition, offset)."""
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    return list(seen.values())


def version_key(r):
    return (us(r["timestamp"]), r["partition"], r["offset"])


def ok_messages(rows):
    out = []
    for r in distinct_messages(rows):
        status, record = decode(r["value"])
        if status == "ok":
            out.append((r, record))
    return out


def latest_ok(rows):
    best = {}
    for r, record in ok_messages(rows):
        k = record["task_id"]
        if k not in best or version_key(r) > version_key(best[k][0]):
            best[k] = (r, record)
    return {k: rec for k, (r, rec) in best.items()}


def table_after(rows, stored):
    table = {s["task_id"]: {f: s[f] for f in RECORD_FIELDS} for s in stored}
    table.update(latest_ok(rows))
    return table


def runs_of(rows, gap_us: int = HOUR_US):
    """Run number (from 1) of each distinct message, by timestamp gaps."""
    msgs = sorted(distinct_messages(rows), key=lambda r: us(r["timestamp"]))
    run, last, out = 0, None, {}
    for r in msgs:
        t = us(r["timestamp"])
        if last is None or t - last >= gap_us:
            run += 1
        last = t
        out[(r["topic"], r["partition"], r["offset"])] = run
    return out


def late(rows):
    out = {}
    by_partition = defaultdict(list)
    for r in distinct_messages(rows):
        by_partition[(r["topic"], r["partition"])].append(r)
    for part, msgs in by_partition.items():
        msgs.sort(key=lambda r: r["offset"])
        best = None
        for r in msgs:
            t = us(r["timestamp"])
            if best is not None and best > t:
                out[(r["topic"], r["partition"], r["offset"])] = best - t
            best = t if best is None else max(best, t)
    return out


def quantile_ok(values, q, got, slack=0.01):
    """Whether ``got`` is a value whose rank is within slack*n of ceil(q*n)."""
    vals = sorted(values)
    n = len(vals)
    target = math.ceil(q * n)
    lo = max(1, math.floor(target - slack * n))
    hi = min(n, math.ceil(target + slack * n))
    return got in vals[lo - 1:hi]


_EDGE = re.compile(r"^\s+|\s+$")


def normal_id(task_id: str) -> str:
    return _EDGE.sub("", task_id).lower()
