"""Structured Streaming jobs that stage and merge arriving records."""
