"""The activity message format: UTF-8 text ``user_id,ts_ms,url`` with no quoting or escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = ","
FIELD_COUNT = 3

# Padding is every character up to U+0020. No-break spaces and byte order marks are not trimmed.
_PADDING = "".join(map(chr, range(0x21)))
_PADDED_INTEGER = r"\A[\x00-\x20]*+[+-]?[0-9]++[\x00-\x20]*+\z"


def format_message(
    user_id: Column | str, ts_ms: Column | str, url: Column | str
) -> Column:
    """Serialize a page view as message text."""
    return F.concat_ws(SEPARATOR, user_id, ts_ms, url)


def decode_utf8(value: Column) -> Column:
    """Decode message bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def strip_trailing_empty_fields(line: Column) -> Column:
    """Strip trailing empty fields, which do not count toward the number of fields."""
    return F.when(line.endswith(SEPARATOR), F.rtrim(line, F.lit(SEPARATOR))).otherwise(
        line
    )


def first_fields(line: Column, count: int) -> Column:
    """Return the prefix of a line containing its first ``count`` fields."""
    return F.substring_index(line, SEPARATOR, count)


def last_field(line: Column) -> Column:
    """Return the last comma-separated field of a line."""
    return F.substring_index(line, SEPARATOR, -1)


def trim_field(field: Column) -> Column:
    """Trim leading and trailing padding from a field."""
    return F.btrim(field, F.lit(_PADDING))


def extract_user_id(value: Column) -> Column:
    """Extract the user id from message bytes without decoding the other fields."""
    return trim_field(decode_utf8(first_fields(value.cast("string"), 1)))


def parse_integer(field: Column) -> Column:
    """Parse optionally padded ASCII digits as a signed 64-bit integer, or null if invalid."""
    return F.when(field.rlike(_PADDED_INTEGER), field.try_cast("bigint"))
