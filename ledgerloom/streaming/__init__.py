"""Structured Streaming jobs that keep the decoded tables current."""
