"""Date and time expressions.

Stored times are ``timestamp_ntz`` values holding UTC wall-clock time. ``date_trunc`` would turn
them into zoned timestamps and truncate in the session zone, so truncation here is rebuilt from
the value's own fields, which gives the same answer in any session zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_to_second(ts: Column | str) -> Column:
    """Drop the fractions of a second of a ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                                F.second(c))


def floor_to_hour(ts: Column | str) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its hour."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0),
                                F.lit(0))


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a ``timestamp_ntz``, as an exact ``bigint``.

    Built from the value's own fields, so no session zone or daylight-saving shift enters.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    whole_minutes = (F.unix_date(F.to_date(c)).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c))
    return whole_minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def epoch_seconds(ts: Column | str) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a ``timestamp_ntz`` (``bigint``)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_date(F.to_date(c)).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
            + F.second(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond fractions, from exact integer arithmetic."""
    return (epoch_micros(end) - epoch_micros(start)) / 1_000_000


def parse_timestamp(value: Column | str) -> Column:
    """Read UTC text like ``2024-03-01T12:30:00.25Z`` as a ``timestamp_ntz``.

    One to six digits may follow a point after the seconds. Any other text, impossible dates
    included, is NULL; it never fails the job.
    """
    c = F.col(value) if isinstance(value, str) else value
    written = c.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z\z")
    return F.when(written, F.regexp_replace(c, "Z", "").try_cast("timestamp_ntz"))


def parse_logical_day(value: Column | str) -> Column:
    """Read a ``YYYY-MM-DD`` logical day as a date, failing the job on text that is no date.

    ``to_date`` already raises in ANSI mode; the explicit ``raise_error`` keeps the failure when
    a session runs with ANSI mode off.
    """
    c = F.col(value) if isinstance(value, str) else value
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return (F.when(c.isNull(), F.lit(None).cast("date"))
            .when(parsed.isNull(),
                  F.raise_error(F.concat(F.lit("logical day is not a YYYY-MM-DD date: "), c))
                  .cast("date"))
            .otherwise(parsed))


def timestamp_to_date(ts: Column | str) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c)


def month_key(day: Column | str) -> Column:
    """Year and month of a date as one number, such as 202401."""
    c = F.col(day) if isinstance(day, str) else day
    return (F.year(c) * 100 + F.month(c)).cast("int")


def validate_day(run_date: str | _dt.date) -> _dt.date:
    """Validate a run date given as ``YYYY-MM-DD`` text before it reaches a path or a filter."""
    if isinstance(run_date, _dt.datetime):
        return run_date.date()
    if isinstance(run_date, _dt.date):
        return run_date
    text = str(run_date)
    try:
        day = _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"run_date is not a YYYY-MM-DD date: {text!r}") from exc
    if day.isoformat() != text:
        raise ValueError(f"run_date is not a YYYY-MM-DD date: {text!r}")
    return day
