"""Structured Streaming jobs: trip ingestion, hourly windows and scoring."""
