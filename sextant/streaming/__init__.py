"""Structured Streaming jobs: continuous drift alarms and record upserts."""
