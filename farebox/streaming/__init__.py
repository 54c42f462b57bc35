"""Structured Streaming jobs over the journey and request feeds."""
