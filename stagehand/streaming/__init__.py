"""Structured Streaming jobs over arriving extract and log files."""
