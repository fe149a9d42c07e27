"""Shapes of physical plans: pruning, pushdown, shuffles, no Python on the ingest path."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from taskstream.operators.keyed import latest_by_key
from taskstream.operators.messages import VERSION_ORDER, ok_messages
from taskstream.plans import inputs, table_jobs
from taskstream.schema import KEY, VALUE_FIELDS


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_prompt_scan_reads_two_columns(spark, small_dir):
    plan = physical(table_jobs.select_prompts(spark, small_dir))
    assert "ReadSchema: struct<task_id:string,prompt:string>" in plan


def test_time_filter_reaches_the_scan(spark, small_dir):
    at = datetime(2026, 5, 1, tzinfo=timezone.utc)
    plan = physical(table_jobs.table_as_of(spark, small_dir, at))
    assert "PushedFilters: [IsNotNull(timestamp), LessThanOrEqual(timestamp" in plan


def test_latest_by_key_reduces_before_its_one_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"), F.lit("x").alias("s"))
    plan = physical(latest_by_key(df, "k", ["v"]))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in plan


def test_ingest_path_has_no_python(spark, small_dir):
    ok = ok_messages(inputs.topic(spark, small_dir))
    latest = latest_by_key(ok, KEY, VERSION_ORDER, list(VALUE_FIELDS) + list(VERSION_ORDER))
    plan = physical(latest)
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert python_node not in plan
    optimized = latest._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("from_json") == 1
