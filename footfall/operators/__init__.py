"""Reusable DataFrame operators that stay parallel when keys are heavily skewed."""
