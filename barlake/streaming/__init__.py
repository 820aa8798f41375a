"""Structured Streaming jobs over landed messages and files."""
