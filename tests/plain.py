"""Brute-force reference implementations in pure Python, used to verify the Spark plans."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from footfall.layouts import ACTIVITY_EVENTS, USER_ACTIVITY
from tests.tables import read_rows

GAP = DELAY = 5_000
MAX_TIMESTAMP_MS = 9_223_372_036_854_775

_PADDING = "".join(map(chr, range(33)))


class Event(NamedTuple):
    user: str
    ts: int
    url: str


def decode(value: bytes | None) -> Event | str:
    """Decode a message into an event, or return the rejection reason."""
    if value is None:
        return "error"
    fields = value.decode(errors="replace").rstrip(",").split(",")
    if len(fields) != 3:
        return "malformed"
    user, ts, url = (field.strip(_PADDING) for field in fields)
    if not re.fullmatch(r"[+-]?[0-9]+", ts) or not -(2**63) <= int(ts) < 2**63:
        return "error"
    return (
        Event(user, int(ts), url)
        if abs(int(ts)) <= MAX_TIMESTAMP_MS
        else "out_of_range"
    )


def read_arrivals(data_dir: str) -> list[tuple[dict, Event]]:
    """Return a (record, event) pair for each decodable topic record, in arrival order."""
    records = sorted(
        read_rows(data_dir, USER_ACTIVITY),
        key=lambda row: (
            row["broker_time"],
            row["topic_partition"],
            row["record_offset"],
        ),
    )
    decoded = ((record, decode(record["record_value"])) for record in records)
    return [(record, event) for record, event in decoded if isinstance(event, Event)]


def read_logged_events(data_dir: str) -> list[Event]:
    rows = read_rows(data_dir, ACTIVITY_EVENTS)
    events = (Event(row["user_id"], row["ts_ms"], row["url"]) for row in rows)
    return [
        event
        for event in events
        if None not in event and abs(event.ts) <= MAX_TIMESTAMP_MS
    ]


def sessions(events: Iterable[Sequence], gap_ms: int = GAP) -> list[list[Event]]:
    """Group events into sessions, ordered by user and timestamp."""
    groups: list[list[Event]] = []
    for event in sorted(Event(*event) for event in events):
        if (
            groups
            and groups[-1][-1].user == event.user
            and event.ts - groups[-1][-1].ts <= gap_ms
        ):
            groups[-1].append(event)
        else:
            groups.append([event])
    return groups


def read_session_paths(data_dir: str) -> list[list[str]]:
    """Return the sequence of URLs for each logged session."""
    return [
        [event.url for event in session]
        for session in sessions(read_logged_events(data_dir))
    ]


def result(session: list[Event]) -> tuple[str, int, int]:
    """Convert a session to a row of the results table."""
    return session[0].user, len(session), session[0].ts


def simulate_micro_batches(
    batches: Sequence[list[Event]], watermarks: Iterable[int] | None = None
) -> list[list[tuple]]:
    """Return the session results emitted by each micro-batch.

    ``watermarks`` gives the watermark after each batch (default: max event time minus ``DELAY``).
    A batch drops events whose sessions the previous watermark would already have closed.
    """
    if watermarks is None:
        watermarks = (
            max((event.ts - DELAY for event in batch), default=0) for batch in batches
        )
    watermark, pending, emitted = 0, [], []
    for batch, batch_watermark in zip(batches, watermarks, strict=True):
        pending += [
            event for event in batch if event.ts > 0 and event.ts + GAP > watermark
        ]
        watermark = max(watermark, batch_watermark)
        batch_sessions = sessions(pending)
        emitted.append(
            [
                result(session)
                for session in batch_sessions
                if session[-1].ts + GAP <= watermark
            ]
        )
        pending = [
            event
            for session in batch_sessions
            if session[-1].ts + GAP > watermark
            for event in session
        ]
    return emitted


def simulate_per_record_watermark(events: Iterable[Event]) -> tuple[list[tuple], int]:
    """Return closed sessions and the dropped event count, advancing the watermark per record."""
    watermark, dropped_count = float("-inf"), 0
    sessions_by_user: dict[str, list[list[int]]] = defaultdict(list)
    for user, ts, _ in events:
        to_merge, unchanged = [], []
        for session in sessions_by_user[user]:
            is_open = session[-1] + GAP > watermark
            is_within_gap = session[0] - GAP <= ts <= session[-1] + GAP
            (to_merge if is_open and is_within_gap else unchanged).append(session)
        if to_merge or ts + GAP > watermark:
            sessions_by_user[user] = [*unchanged, sorted(sum(to_merge, [ts]))]
        else:
            dropped_count += 1
        watermark = max(watermark, ts - DELAY)
    closed_sessions = [
        (user, len(session), session[0])
        for user, user_sessions in sessions_by_user.items()
        for session in user_sessions
        if session[-1] + GAP <= watermark
    ]
    return closed_sessions, dropped_count


def sessionize_with_limit(
    events: Iterable[Sequence], max_duration_ms: int, gap_ms: int = GAP
) -> list[tuple]:
    """Return (user, clicks, start, duration, start reason) for each duration-capped session."""
    rows, seen_users = [], set()
    for session in sessions(events, gap_ms):
        start_reason = "gap" if session[0].user in seen_users else "first"
        seen_users.add(session[0].user)
        while session:
            segment = [
                event
                for event in session
                if event.ts - session[0].ts <= max_duration_ms
            ]
            rows.append(
                (*result(segment), segment[-1].ts - segment[0].ts, start_reason)
            )
            session, start_reason = session[len(segment) :], "limit"
    return rows
