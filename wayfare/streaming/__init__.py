"""Structured Streaming jobs over arrival extract files."""
