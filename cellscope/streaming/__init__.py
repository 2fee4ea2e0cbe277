"""Structured Streaming jobs that keep results current as log files arrive."""
