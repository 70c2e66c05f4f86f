"""Structured Streaming jobs over arriving timestamp-family result files."""
