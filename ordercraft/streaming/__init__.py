"""Structured Streaming versions of landing, cleaning and the EUR reports."""
