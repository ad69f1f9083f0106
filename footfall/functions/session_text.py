"""String representations of a session: its single-column key and its console output."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.clock import is_valid_epoch_ms, micros_to_naive

# Console output format for one result row.
_LINE_FORMAT = "SessionResult{userId='%s', totalClicks=%s, sessionStartTime=%s}"

_KEY_SEPARATOR = "|"
_PLAIN_INTEGER = r"\A(0|-?[1-9][0-9]*)\z"


def build_group_key(user_id: Column | str, start_ms: Column | str) -> Column:
    """Build the session key ``user_id|start_ms``, with the start time in epoch milliseconds."""
    return F.concat_ws(_KEY_SEPARATOR, user_id, start_ms)


def parse_key_start_ms(key: Column) -> Column:
    """Parse a key's start time, or return null if it is not valid ``build_group_key`` output."""
    suffix = F.substring_index(key, _KEY_SEPARATOR, -1)
    start_ms = F.when(
        key.contains(_KEY_SEPARATOR) & suffix.rlike(_PLAIN_INTEGER),
        suffix.try_cast("bigint"),
    )
    return F.when(is_valid_epoch_ms(start_ms), start_ms)


def parse_key_user_id(key: Column) -> Column:
    """Parse the user id from a group key. Ids may contain ``|``, so split on the last one."""
    suffix = F.substring_index(key, _KEY_SEPARATOR, -1)
    return F.left(key, F.length(key) - F.length(suffix) - 1)


def format_session_result() -> Column:
    """Format a result row as one line, with its start in UTC and at least one fractional digit."""
    start_us = F.unix_micros("session_start_time")
    fraction_suffix = F.when(start_us % 1_000_000 == 0, ".0").otherwise("")
    start_text = F.concat(micros_to_naive(start_us).cast("string"), fraction_suffix)
    return F.format_string(_LINE_FORMAT, "user_id", "total_clicks", start_text)
