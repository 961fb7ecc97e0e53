"""Structured Streaming jobs: feed ingest, live scoring, and the live trend."""
