"""Structured Streaming jobs: continuous intake, event deduplication, windows, sessions, joins and state."""
