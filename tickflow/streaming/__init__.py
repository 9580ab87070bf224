"""Structured Streaming jobs that run live, catch up on a backlog, or replay a whole log."""
