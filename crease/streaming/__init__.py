"""Structured Streaming jobs over landed match files."""
