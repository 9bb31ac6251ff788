"""Structured Streaming jobs over vendor API responses as they land."""
