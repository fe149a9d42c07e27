"""Per-key operators against plain per-key ordering, including a hot key over many buckets."""

import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taskstream.operators.keyed import FIRST_BUCKET, latest_by_key, with_previous


def _rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.6 else rng.choice(["a", "b", None])
        ts = rng.randrange(0, 40)
        value = rng.choice(["x", "y", None])
        rows.append((key, ts, i, value, True, ts // 3))
        if rng.random() < 0.1:
            rows.append((key, ts, i, value, True, ts // 3))
    for key in ("hot", "a"):
        rows.append((key, None, None, "stored", False, FIRST_BUCKET))
    return rows


SCHEMA = "k string, ts long, pos long, v string, counted boolean, bucket long"


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.integers(0, 10_000), st.integers(1, 120))
def test_with_previous_matches_plain_ordering(spark, seed, n):
    rows = _rows(seed, n)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {
        (r["k"], r["pos"]): (r["_prev"], r["_has_prev"], r["_index"])
        for r in with_previous(df, "k", ["ts", "pos"], "v", "bucket", counted="counted").collect()
        if r["counted"]
    }
    want = {}
    for key in {r[0] for r in rows}:
        seq, seen = [], set()
        for r in sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or 0)):
            if (r[1], r[2]) in seen:
                continue
            seen.add((r[1], r[2]))
            seq.append(r)
        index = 0
        for j, r in enumerate(seq):
            if r[4]:
                index += 1
                want[(key, r[2])] = (seq[j - 1][3] if j else None, j > 0, index)
    assert got == want


def test_latest_by_key_with_null_orders(spark):
    df = spark.createDataFrame(
        [("k", None, "stored"), ("k", 1, "one"), ("k", 2, None), ("j", None, "only")], "k string, o long, v string"
    )
    got = {r["k"]: r["v"] for r in latest_by_key(df, "k", ["o"]).collect()}
    assert got == {"k": None, "j": "only"}


def test_hot_buckets_split_without_changing_the_order(spark):
    from pyspark.sql import functions as F

    from taskstream.operators.keyed import adaptive_buckets

    rows = _rows(7, 150)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("t", F.timestamp_seconds(F.col("ts") * 100))
    plain = with_previous(df, "k", ["ts", "pos"], "v", "bucket", counted="counted")
    split = adaptive_buckets(df.drop("bucket"), "k", "t", coarse_us=3_600_000_000, fine_us=100_000_000, max_rows=5)
    assert split.select("_bucket").distinct().count() > df.select("bucket").distinct().count()
    hot = with_previous(split, "k", ["ts", "pos"], "v", "_bucket", counted="counted")
    columns = ["k", "pos", "_prev", "_has_prev", "_index"]
    assert sorted(map(tuple, hot.where("counted").select(columns).collect()), key=str) == sorted(
        map(tuple, plain.where("counted").select(columns).collect()), key=str)
