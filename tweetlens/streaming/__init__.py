"""Structured Streaming jobs that incrementally update tables as tweets arrive."""
