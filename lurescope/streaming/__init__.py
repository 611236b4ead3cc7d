"""Structured Streaming jobs that incrementally update tables as feeds, pages and logs arrive."""
