"""Jobs compared with the DuckDB statements kept beside them."""

from pathlib import Path

import pytest

import taskstream.plans as plans
from taskstream.plans import dataset_jobs, progress_jobs, stream_jobs, table_jobs, topic_reports
from tests.sql_compare import compare

SQL_DIR = Path(plans.__file__).parent / "sql"
JOBS = {
    "select_prompts": table_jobs.select_prompts,
    "first_prompts": table_jobs.first_prompts,
    "scan_table": table_jobs.scan_table,
    "bug_type_counts": table_jobs.bug_type_counts,
    "null_field_profile": table_jobs.null_field_profile,
    "prompt_length_profile": table_jobs.prompt_length_profile,
    "conform_items": dataset_jobs.conform_items,
    "dataset_split_counts": dataset_jobs.dataset_split_counts,
    "task_id_conflicts": dataset_jobs.task_id_conflicts,
    "stream_progress_summary": progress_jobs.stream_progress_summary,
    "replayed_batches": progress_jobs.replayed_batches,
    "query_daily_throughput": progress_jobs.query_daily_throughput,
    "empty_batch_share": progress_jobs.empty_batch_share,
    "trigger_time_quantiles": progress_jobs.trigger_time_quantiles,
    "source_offset_continuity": progress_jobs.source_offset_continuity,
    "offset_gaps": topic_reports.offset_gaps,
    "dedup_topic": topic_reports.dedup_topic,
    "late_messages": topic_reports.late_messages,
    "payload_size_quantiles": topic_reports.payload_size_quantiles,
    "hourly_message_counts": stream_jobs.hourly_message_counts,
}


def test_every_statement_has_a_job():
    assert {p.stem for p in SQL_DIR.glob("*.sql")} == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["odd", "small"])
def test_job_matches_statement(spark, name, which, odd_dir, small_dir):
    d = odd_dir if which == "odd" else small_dir
    assert compare(JOBS[name](spark, d), (SQL_DIR / f"{name}.sql").read_text(), d) == []
