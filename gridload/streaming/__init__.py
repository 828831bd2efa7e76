"""Incremental loads for file-based sources, built on Structured Streaming."""
