"""Structured Streaming jobs over the deal change feed."""
