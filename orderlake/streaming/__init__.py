"""Structured Streaming jobs over a landing folder of run files."""
