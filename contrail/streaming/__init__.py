"""Structured Streaming jobs. Each is checkpointed and can replay a batch without creating duplicates."""
