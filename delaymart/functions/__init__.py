"""Column expressions shared by the jobs; all of them run inside the JVM."""

from delaymart.functions.expressions import (
    airport_name,
    archive_period,
    month_index,
    parse_field,
    is_bad_field,
    flight_day_epoch_seconds,
    scheduled_departure,
)

__all__ = [
    "airport_name",
    "archive_period",
    "month_index",
    "parse_field",
    "is_bad_field",
    "flight_day_epoch_seconds",
    "scheduled_departure",
]
