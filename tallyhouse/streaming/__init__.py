"""Structured Streaming jobs that update tables incrementally, using the same rules as the batch loads."""
