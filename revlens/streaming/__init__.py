"""Structured Streaming jobs over delivered review files."""
