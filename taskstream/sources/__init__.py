"""Readers: the task dataset, topic folders (batch and stream) and progress reports."""

from taskstream.sources.dataset import read_dataset, select_items
from taskstream.sources.progress import progress_frame, read_progress_reports
from taskstream.sources.topic import (
    read_topic,
    read_topic_stream,
    save_start_mark,
    tail_topic_stream,
)

__all__ = [
    "progress_frame",
    "read_dataset",
    "read_progress_reports",
    "read_topic",
    "read_topic_stream",
    "save_start_mark",
    "select_items",
    "tail_topic_stream",
]
