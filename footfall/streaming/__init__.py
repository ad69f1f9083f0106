"""Structured Streaming jobs over the activity topic."""
