"""Structured Streaming versions of the feed ingest and the running reports."""
