"""Structured Streaming jobs that ingest from a landing folder and can be safely restarted at any point."""
