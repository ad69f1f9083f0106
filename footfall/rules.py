"""The timing rules that define a session, and their defaults."""

from dataclasses import dataclass

# Inactivity longer than GAP_MS ends a session. Events may arrive up to DELAY_MS out of order.
# A topic partition idle for longer than IDLE_TIMEOUT_MS stops holding back the watermark.
GAP_MS = 5_000
DELAY_MS = 5_000
IDLE_TIMEOUT_MS = 10_000


def require_positive(name: str, value: int) -> None:
    """Raise ``ValueError`` for a non-positive setting, which would give an empty Spark result."""
    if value <= 0:
        raise ValueError(f"{name} must be greater than zero, got {value}")


@dataclass(frozen=True)
class SessionRules:
    """Inactivity gap (``gap_ms``) and watermark delay (``delay_ms``) for streaming sessions."""

    gap_ms: int = GAP_MS
    delay_ms: int = DELAY_MS

    def __post_init__(self) -> None:
        require_positive("gap", self.gap_ms)
        if self.delay_ms < 0:
            raise ValueError(f"delay must not be negative, got {self.delay_ms}")


DEFAULT_RULES = SessionRules()
