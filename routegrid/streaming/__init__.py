"""Structured Streaming jobs: ranking snapshot, live leaderboards, line ingest."""
