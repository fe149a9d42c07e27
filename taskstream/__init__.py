"""taskstream: ingest code-generation benchmark tasks through a topic into a keyed table, on Spark.

Dataset items are conformed to a fixed 15-field task record, published to a topic as
JSON, decoded strictly with Structured Streaming, and upserted (last write per task_id
wins) into a restart-safe keyed table; rejected messages go to a quarantine. The
package also reports on the topic, the table and streaming progress, and runs a code
model over stored prompts.
"""

__version__ = "0.1.0"
