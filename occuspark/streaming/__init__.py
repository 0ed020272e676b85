"""Structured Streaming jobs over the change feed and new field records."""
