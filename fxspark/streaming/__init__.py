"""Structured Streaming jobs over a landing folder of payload files."""
