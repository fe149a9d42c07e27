"""Progress reports built by the test: several sources, gaps, missing batches and reruns."""

from datetime import datetime, timedelta, timezone

from taskstream.operators.progress import replayed_batches, source_offset_continuity
from taskstream.sources.progress import PROGRESS_SCHEMA

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def report(run, batch, minutes, sources, rows=10):
    durations = (1, 1, 1, 1, 100 + batch, 1)
    return ("q", run, "ingest", batch, T0 + timedelta(minutes=minutes), rows, None, 5.0, durations,
            [("src", start, end, rows) for start, end in sources])


def test_offset_continuity_with_two_sources(spark):
    # Made-up events: batch 2 skips ahead on source 1, batch 4 has no report of batch 3,
    # and run r2 reran batch 1 with corrected offsets, reported twice.
    rows = [
        report("r1", 0, 0, [(None, '{"o":1}'), (None, '{"o":10}')]),
        report("r1", 1, 1, [('{"o":1}', '{"o":2}'), ('{"o":10}', '{"o":11}')]),
        report("r2", 1, 2, [('{"o":1}', '{"o": 3}'), ('{"o":10}', '{"o":12}')], rows=7),
        report("r2", 1, 2, [('{"o":1}', '{"o": 3}'), ('{"o":10}', '{"o":12}')], rows=7),
        report("r2", 2, 3, [('{"o":3}', '{"o":4}'), ('{"o":13}', '{"o":14}')]),
        report("r2", 4, 5, [('{"o":5}', '{"o":6}'), ('{"o":15}', '{"o":16}')]),
    ]
    df = spark.createDataFrame(rows, PROGRESS_SCHEMA)
    got = sorted(tuple(r) for r in source_offset_continuity(df).collect())
    assert got == [
        ("q", 2, 1, "gap", '{"o":13}', '{"o":12}'),
        ("q", 4, 0, "missing_previous", '{"o":5}', None),
        ("q", 4, 1, "missing_previous", '{"o":15}', None),
    ]
    replays = [tuple(r) for r in replayed_batches(df).select("batch_id", "runs", "rows_each").collect()]
    assert replays == [(1, 2, 7)]
