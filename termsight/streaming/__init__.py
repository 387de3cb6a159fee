"""Structured Streaming jobs: contact ingest and request scoring, restartable from checkpoints."""
