"""Structured Streaming jobs over the hourly price feed."""
