"""Structured Streaming jobs over landed files: ingest, enrichment, running counts and windowed metrics.

Every job reads a folder of landed Parquet files with a checkpoint, so a
restart resumes after the last committed micro-batch. Sinks are idempotent
per batch id: a replayed micro-batch rewrites its own folder.
"""
