"""Cluster runtime utilities: shared storage, checkpoints and task code serialization."""
