"""Column expressions: time arithmetic, the message format and session identifiers."""
