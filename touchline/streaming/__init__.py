"""Structured Streaming jobs that keep Bronze-derived state current."""
