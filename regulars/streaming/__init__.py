"""Structured Streaming jobs over arriving order lines."""
