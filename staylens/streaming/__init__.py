"""Incremental versions of the calendar and review summaries on Structured Streaming."""
