"""Structured Streaming jobs: capture the topic into a line archive, replay
it, ingest events into the detail tables, and keep running aggregates."""
