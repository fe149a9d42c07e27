"""Reports over streaming progress events (one row per micro-batch run).

A listener may report an event twice and a restarted run may repeat the last batch
of the previous one; events that agree on (run_id, batch_id) are copies and count
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskstream.functions.payload import utc_day



def trigger_ms():
    """Trigger time of a batch, in milliseconds."""
    return F.col("duration_ms.triggerExecution")


def distinct_reports(reports: DataFrame) -> DataFrame:
    """Reports once per (run_id, batch_id); repeats are copies."""
    return reports.dropDuplicates(["run_id", "batch_id"])


def stream_progress_summary(reports: DataFrame) -> DataFrame:
    """Per (query_id, run_id): name, batch range, batches, rows, trigger time, start, end, mean rate."""
    return distinct_reports(reports).groupBy("query_id", "run_id").agg(
        F.max("name").alias("name"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.count_distinct("batch_id").alias("batches"),
        F.sum("num_input_rows").alias("rows"),
        F.sum(trigger_ms()).alias("trigger_ms"),
        F.min("ts").alias("started"),
        F.max("ts").alias("ended"),
        F.avg("processed_rows_per_second").alias("avg_processed_rate"),
    )


def replayed_batches(reports: DataFrame) -> DataFrame:
    """Batches of a query reported by two or more runs, with the latest report's row count."""
    per_batch = distinct_reports(reports).groupBy("query_id", "batch_id").agg(
        F.count_distinct("run_id").alias("runs"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max_by("num_input_rows", F.struct("ts", "run_id")).alias("rows_each"),
    )
    return per_batch.where(F.col("runs") >= 2)


def query_daily_throughput(reports: DataFrame) -> DataFrame:
    """Per query and UTC day: batches, empty batches, rows and trigger time (total and largest)."""
    return distinct_reports(reports).groupBy("query_id", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count(F.when(F.col("num_input_rows") == 0, 1)).alias("empty_batches"),
        F.sum("num_input_rows").alias("rows"),
        F.coalesce(F.sum(trigger_ms()), F.lit(0)).cast("long").alias("trigger_ms"),
        F.max(trigger_ms()).alias("max_trigger_ms"),
    )


def trigger_time_quantiles(reports: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per query: count, approximate p50/p95/p99 and exact maximum of trigger time.

    With ``accuracy`` 10,000 the rank error stays under n/10,000; each quantile is one of
    the observed values.
    """
    values = distinct_reports(reports).where(trigger_ms().isNotNull()).select("query_id", trigger_ms().alias("t"))
    stats = values.groupBy("query_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("t", [0.5, 0.95, 0.99], accuracy).alias("_q"),
        F.max("t").alias("max_ms"),
    )
    return stats.select("query_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                        F.col("_q")[2].alias("p99"), "max_ms")


def _canonical_json(text):
    return F.to_json(F.try_parse_json(text))


def source_offset_continuity(reports: DataFrame) -> DataFrame:
    """Batches whose sources do not start where the previous batch's latest report ended."""
    latest = distinct_reports(reports).groupBy("query_id", "batch_id").agg(
        F.max_by("sources", F.struct("ts", "run_id")).alias("sources")
    )
    first_batch = latest.groupBy("query_id").agg(F.min("batch_id").alias("_first"))
    current = latest.join(first_batch, "query_id").where(F.col("batch_id") > F.col("_first")).select(
        "query_id", "batch_id", F.posexplode("sources").alias("source_index", "_s")
    ).select("query_id", "batch_id", "source_index", F.col("_s.startOffset").alias("start_offset"))
    previous_batches = latest.select("query_id", (F.col("batch_id") + 1).alias("batch_id"),
                                     F.lit(True).alias("_prev_exists"))
    previous_sources = latest.select(
        "query_id", (F.col("batch_id") + 1).alias("batch_id"),
        F.posexplode("sources").alias("source_index", "_s"),
    ).select("query_id", "batch_id", "source_index", F.col("_s.endOffset").alias("previous_end"))
    joined = current.join(previous_batches, ["query_id", "batch_id"], "left").join(
        previous_sources, ["query_id", "batch_id", "source_index"], "left"
    )
    missing = F.col("_prev_exists").isNull()
    gap = ~_canonical_json(F.col("start_offset")).eqNullSafe(_canonical_json(F.col("previous_end")))
    return joined.where(missing | gap).select(
        "query_id", "batch_id", F.col("source_index").cast("int").alias("source_index"),
        F.when(missing, F.lit("missing_previous")).otherwise(F.lit("gap")).alias("kind"),
        "start_offset",
        F.when(missing, F.lit(None).cast("string")).otherwise(F.col("previous_end")).alias("previous_end"),
    )


def empty_batch_share(reports: DataFrame) -> DataFrame:
    """Per run: distinct batches, those that read no rows, and their share."""
    per_run = distinct_reports(reports).groupBy("query_id", "run_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.count_distinct(F.when(F.col("num_input_rows") == 0, F.col("batch_id"))).alias("empty"),
    )
    return per_run.select("query_id", "run_id", "batches", "empty",
                          (F.col("empty") / F.col("batches")).cast("double").alias("share"))


__all__ = [
    "empty_batch_share",
    "query_daily_throughput",
    "replayed_batches",
    "source_offset_continuity",
    "stream_progress_summary",
    "trigger_time_quantiles",
]
