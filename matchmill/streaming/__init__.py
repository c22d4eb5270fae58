"""Structured Streaming jobs that update tables as new files arrive."""
