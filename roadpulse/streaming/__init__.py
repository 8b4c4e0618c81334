"""Structured Streaming jobs over the reading, report and log feeds."""
