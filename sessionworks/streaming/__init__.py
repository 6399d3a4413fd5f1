"""Structured Streaming jobs with durable progress."""
