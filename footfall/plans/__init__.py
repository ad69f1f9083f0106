"""Batch analyses implemented as DataFrame transformations, grouped by subject."""
