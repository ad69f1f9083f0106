"""Footfall test suite and shared test helpers."""
