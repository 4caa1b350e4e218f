"""Incremental updates of snapshots and reports from incoming files, using Structured Streaming."""
