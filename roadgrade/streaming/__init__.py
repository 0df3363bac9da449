"""Structured Streaming jobs that incrementally update stored tables as reports and predictions arrive."""
