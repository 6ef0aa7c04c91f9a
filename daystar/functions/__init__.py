"""Column expressions used by the operators: dates, day windows and keys."""

from daystar.functions.dates import (
    as_day,
    clock_time,
    closed_day_bounds,
    day_prefix,
    event_day,
    instant,
    is_valid_iso_datetime,
    midnight,
    next_midnight,
)
from daystar.functions.keys import NULL_KEY_TEXT, open_flag, surrogate_key, timestamp_text, version_key

__all__ = [
    "as_day", "clock_time", "closed_day_bounds", "day_prefix", "event_day", "instant", "is_valid_iso_datetime",
    "midnight", "next_midnight", "NULL_KEY_TEXT", "open_flag",
    "surrogate_key", "timestamp_text", "version_key",
]
