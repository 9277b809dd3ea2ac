"""Column-expression helpers: dates and times, and missing measures.

Everything here returns a ``Column`` built from built-in Spark functions, so it stays inside
whole-stage code generation and never calls back into Python per row.
"""

from coinlake.functions.measures import nan_to_null
from coinlake.functions.time import (
    epoch_micros,
    epoch_seconds,
    floor_to_hour,
    floor_to_second,
    month_key,
    parse_logical_day,
    parse_timestamp,
    seconds_between,
    timestamp_to_date,
    validate_day,
)

__all__ = [
    "epoch_micros",
    "epoch_seconds",
    "floor_to_hour",
    "floor_to_second",
    "month_key",
    "nan_to_null",
    "parse_logical_day",
    "parse_timestamp",
    "seconds_between",
    "timestamp_to_date",
    "validate_day",
]
