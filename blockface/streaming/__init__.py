"""Incremental versions of the count and report jobs on Structured Streaming."""
