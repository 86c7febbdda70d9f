"""Incremental ingest and run-report jobs built on Structured Streaming."""
