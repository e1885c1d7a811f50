"""Incremental loading and continuous reports with Structured Streaming."""
