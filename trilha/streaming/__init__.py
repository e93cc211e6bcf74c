"""Structured Streaming versions of the insert rules."""
