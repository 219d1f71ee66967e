"""Structured Streaming jobs over the rating snapshot feed."""
