"""Synthetic input tables for the tests, including deliberately corrupted records."""

from pathlib import Path
from random import Random

from footfall.functions.clock import DAY_MS, HOUR_MS
from footfall.layouts import (
    ACTIVITY_EVENTS,
    AGGREGATED_COUNTS,
    SESSION_DELIVERIES,
    SESSION_RESULTS,
    USER_ACTIVITY,
)
from tests.tables import TYPED_EVENTS, write_table

HOT_KEY_ROWS = 90

# A minute before midnight on a Sunday, so that sessions cross hour, day and week boundaries.
START_MS = 1_740_355_140_000

_USERS = [
    "a",
    "A",
    "a ",
    "",
    "x|1",
    "o'k",
    "é",
    "e\u0301",
    "🙂" * 255,
    "l" * 256,
    "\u00a0n",
]
_URLS = ["/", "/", "/article/1", "/article/2", "/basket", "/pay", "/pay/done", "/PAY"]
_RARE_URLS = ["", " /padded ", "/find?q=a,b", "/\uff5e", "/🙂", "/end,"]
_CLICK_INTERVALS_MS = [0, 0, 1, 700, 1_500, 3_000, 4_999, 5_000]
_PAUSE_INTERVALS_MS = [5_001, 9_000, 60_000, 1_800_000, 1_800_001, DAY_MS]
_LAGS_MS = [0] * 12 + [
    -7_000,
    1,
    2_000,
    4_999,
    5_001,
    8_000,
    10_000,
    14_000,
    30_000,
    DAY_MS,
]
_INVALID_VALUES = [
    None,
    b"",
    b",,,",
    b"a,1740355140000",
    b"a,1.5,/x",
    b"a,0x10,/x",
    b"a,9223372036854775808,/x",
    b"a,1740355140000000000,/x",
    b"a,1740355140000,/x\n\nb,1740355141000,/y,z",
    b'{"user":"a","ts":1,"url":"/"}',
    b"\xff\xe2\x82,1740355140000,/\xc3",
    b"\xff,\xfe",
    b" a\t, +01740355140000 ,/x,,",
    b"\xef\xbb\xbfa,1740355140000,/x",
]


def write_tables(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables, splitting each across several files."""
    rng = Random(seed)
    views = _generate_views(rng)
    stored_results = _generate_stored_results(rng, views)
    tables = [
        (USER_ACTIVITY, _generate_records(rng, views)),
        (ACTIVITY_EVENTS, _generate_view_log(rng, views)),
        (SESSION_RESULTS, stored_results),
        (AGGREGATED_COUNTS, _generate_aggregated_counts(rng, stored_results)),
        (SESSION_DELIVERIES, _generate_deliveries(rng, stored_results)),
        (TYPED_EVENTS, _generate_typed_events(rng)),
    ]
    for layout, rows in tables:
        shuffled = rng.sample(rows, len(rows))
        for part in range(3):
            write_table(data_dir, layout, shuffled[part::3])
    return str(data_dir)


def _generate_views(rng: Random) -> list[tuple]:
    def generate_user_views(
        user: str, ts: int, count: int, intervals_ms: list[int]
    ) -> list[tuple]:
        views = []
        for _ in range(count):
            ts += rng.choice(intervals_ms)
            views.append((user, ts, rng.choice(_URLS * 8 + _RARE_URLS)))
        return views

    mixed_intervals_ms = _CLICK_INTERVALS_MS * 4 + _PAUSE_INTERVALS_MS
    views = [
        view
        for user in _USERS
        for view in generate_user_views(user, START_MS, 60, mixed_intervals_ms)
    ]
    views += generate_user_views("restless", START_MS, 500, _CLICK_INTERVALS_MS)
    views += generate_user_views(
        "regular", START_MS, 200, _CLICK_INTERVALS_MS * 2 + _PAUSE_INTERVALS_MS[:-1]
    )
    views += generate_user_views("old clock", -20_000, 25, _CLICK_INTERVALS_MS)
    return views + [("repeater", START_MS + 1_000, "/basket")] * 120


def _generate_view_log(rng: Random, views: list[tuple]) -> list[tuple]:
    invalid_views = [
        (None, START_MS, "/"),
        ("a", None, "/"),
        ("a", START_MS, None),
        ("a", 2**62, "/"),
    ]
    return _generate_views(rng) + rng.sample(views, 150) + invalid_views * 2


def _generate_records(rng: Random, views: list[tuple]) -> list[tuple]:
    messages = [
        (
            max(ts, START_MS) + rng.choice(_LAGS_MS),
            user.encode(),
            f"{user},{ts},{url}".encode(),
        )
        for user, ts, url in views
    ]
    messages += [(START_MS + 500, b"a", value) for value in _INVALID_VALUES * 2]
    records = []
    for offset, (arrival_ms, key, value) in enumerate(
        sorted(messages, key=lambda msg: msg[0])
    ):
        key = rng.choice([key] * 40 + [None, b"other"])
        partition = rng.randrange(3) if key is None else sum(key) % 3
        records.append((offset * 1_000, partition, "views", key, value, arrival_ms, 1))
    return records


def _generate_stored_results(rng: Random, views: list[tuple]) -> list[tuple]:
    keys = {
        (user, ts - rng.choice([0, 0, 9 * DAY_MS]))
        for user, ts, _ in rng.sample(views, 500)
        if len(user) <= 255
    }
    return [(user, rng.choice([1, 2, 3, 9, None]), ts) for user, ts in sorted(keys)]


def _generate_aggregated_counts(
    rng: Random, stored_results: list[tuple]
) -> list[tuple]:
    ts_by_key = {
        f"{user}|{ts + rng.choice([0, 0, 1])}": ts
        for user, _, ts in stored_results[::2]
    }
    ts_by_key |= dict.fromkeys(
        ["a", "a|", "a|01", "a|-0", "a|+1", "7", f"a|{2**62}", "|0"], START_MS
    )
    return [
        (key, rng.choice([1, 2, None]), rng.choice([ts, ts + 5_000, ts + 8_000, None]))
        for key, ts in ts_by_key.items()
        if len(key) <= 255
    ]


def _generate_deliveries(rng: Random, stored_results: list[tuple]) -> list[tuple]:
    keys = [(user, ts) for user, _, ts in stored_results[::10]]
    keys += [(user, ts) for user in [*_USERS, None] for ts in (START_MS + 7, None)]
    delivered_keys = rng.choices(keys + [("resent", START_MS)] * len(keys), k=400)
    return [
        (index * 3, index // 50, user, rng.choice([1, 2, None]), ts)
        for index, (user, ts) in enumerate(delivered_keys)
    ]


def _generate_typed_events(rng: Random) -> list[tuple]:
    gap_us = 6 * HOUR_MS * 1_000
    rows = [(None, 0, "view", 1.0), (1, None, "view", 1.0)]
    for user, count in enumerate([1, 30, 30, 200]):
        ts_us = -2 * gap_us
        for _ in range(count):
            ts_us += rng.choice([0, 999, gap_us - 1, gap_us, gap_us + 1])
            event_type = rng.choice(["view", "View", None])
            rows.append(
                (
                    user,
                    ts_us,
                    event_type,
                    rng.choice([0.5, 2.0, 2.0, None, float("nan")]),
                )
            )
    return rows
