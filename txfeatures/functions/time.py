"""Column expressions for event times and calendar days.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Accepted event-time text: date, a space or 'T', time, optional 1-6 digit fraction.
ISO_EVENT_TIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

def epoch() -> Column:
    """1970-01-01 00:00 as a zoneless timestamp literal."""
    return ntz_literal(dt.datetime(1970, 1, 1))


def parse_event_time_text(text: Column) -> Column:
    """Strictly parse event-time text into a zoneless timestamp.

    The text is trimmed and must match ``ISO_EVENT_TIME`` and name a real date
    and time. Anything else (empty, 'null', day-first dates, 30 February)
    gives null rather than an error.
    """
    trimmed = F.trim(text)
    candidate = F.regexp_replace(trimmed, "T", " ").try_cast(T.TimestampNTZType())
    return F.when(trimmed.rlike(ISO_EVENT_TIME), candidate)


def micros_to_timestamp(micros: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 as a wall-clock zoneless timestamp."""
    return F.timestamp_add("MICROSECOND", micros, epoch())


def normalize_event_time(column: Column, data_type: T.DataType) -> Column:
    """Turn an event-time column of any stored form into ``timestamp_ntz``.

    * ``timestamp_ntz``: kept as is.
    * ``timestamp`` (with zone) or ``date``: its wall-clock value in the session zone.
    * integers: microseconds since 1970-01-01 00:00.
    * strings: parsed with ``parse_event_time_text``; bad text becomes null.
    """
    if isinstance(data_type, T.TimestampNTZType):
        return column
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return micros_to_timestamp(column.cast("long"))
    if isinstance(data_type, T.StringType):
        return parse_event_time_text(column)
    if isinstance(data_type, (T.TimestampType, T.DateType)):
        return column.cast("timestamp_ntz")
    raise TypeError(f"event_time of type {data_type.simpleString()} cannot be read as a time")


def event_date(event_time: Column) -> Column:
    """Calendar day of a zoneless event time; null stays null."""
    return event_time.cast("date")


def as_date(day) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def ntz_literal(value: dt.datetime) -> Column:
    """A zoneless timestamp literal built from ISO text, so no time zone ever applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def day_start(day) -> Column:
    """Midnight starting ``day`` as a zoneless timestamp literal."""
    return ntz_literal(dt.datetime.combine(as_date(day), dt.time()))
