"""Structured Streaming jobs: live ingest and the reports it keeps current."""
