"""Structured Streaming jobs that keep the servicing and score tables current."""
