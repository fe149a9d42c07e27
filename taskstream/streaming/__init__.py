"""Structured Streaming jobs: topic ingest, monitoring sinks and streaming aggregates."""
