"""Structured Streaming jobs that keep review tables up to date between batch runs."""
