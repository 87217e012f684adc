"""Structured Streaming jobs that keep the summaries current as facts arrive."""
