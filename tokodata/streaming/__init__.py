"""Structured Streaming jobs: live KPIs, feed ingest, change-log application, arrival counts."""
