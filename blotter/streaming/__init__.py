"""Structured Streaming jobs over the feed."""
