"""Data sources: the activity topic and stored tables, read with explicit schemas."""
