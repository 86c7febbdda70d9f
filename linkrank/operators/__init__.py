"""DataFrame operators: ingest, graph statistics, ranking and run-log analytics."""
