"""Models trained on session data. Each can be fitted, saved, loaded and applied independently."""
