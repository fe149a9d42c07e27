"""Runnable jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet file per table (``topic_messages.parquet``,
``task_items.parquet``, ``stored_tasks.parquet``, ``progress_reports.parquet``,
``gen_settings.parquet``). Jobs that write (topics, tables, checkpoints, archives) do
so in a fresh folder under the session's checkpoint directory.
"""
