"""Structured Streaming jobs: upserts into stored tables and event-time counts."""
