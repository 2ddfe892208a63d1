"""Structured Streaming jobs: ingest, retraining, scoring and monitoring."""
