"""Incremental jobs on Structured Streaming: ingest, document upsert, request answering."""
