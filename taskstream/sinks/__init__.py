"""Writers: publishing records to a topic, and the keyed task table."""

from taskstream.sinks.table import KeyedTable, ensure_namespace
from taskstream.sinks.topic import publish

__all__ = ["KeyedTable", "ensure_namespace", "publish"]
