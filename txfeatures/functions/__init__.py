"""Scalar column functions used by the operators and jobs."""
from txfeatures.functions.time import (
    as_date,
    day_start,
    event_date,
    micros_to_timestamp,
    normalize_event_time,
    parse_event_time_text,
)

__all__ = [
    "as_date",
    "day_start",
    "event_date",
    "micros_to_timestamp",
    "normalize_event_time",
    "parse_event_time_text",
]
