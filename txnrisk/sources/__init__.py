"""Readers and writers for extracts, topics and state shared between jobs."""
