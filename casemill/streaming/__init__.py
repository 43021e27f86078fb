"""Structured Streaming jobs for the file and report feeds."""
