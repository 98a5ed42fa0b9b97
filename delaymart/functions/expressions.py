"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text forms accepted for typed CSV fields.  A field that is non-empty and
# does not match is "dirty": a lenient load turns it into NULL.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Archive names end in ``_{year}_{month}.zip`` with an unpadded month.
ARCHIVE_PERIOD_PATTERN = r"_([0-9]{4})_([0-9]{1,2})\.zip$"


def airport_name(description: Column | str) -> Column:
    """Airport name from a ``place: name`` description.

    The piece between the first and second ``:`` (to the end when there is
    only one), with leading and trailing U+0020 spaces removed; tabs and all
    other characters are kept.  ``A: B: C`` gives ``B``, ``A:`` gives ``''``
    and a description without a colon gives NULL.  ``get`` returns NULL for a
    missing element even with ANSI mode on, where ``getItem`` would raise.
    """
    desc = F.col(description) if isinstance(description, str) else description
    return F.trim(F.get(F.split(desc, ":"), 1))


def archive_period(path: Column | str) -> tuple[Column, Column]:
    """(year, month) of an archive from the ``_YYYY_M.zip`` end of its path."""
    p = F.col(path) if isinstance(path, str) else path
    year = F.regexp_extract(p, ARCHIVE_PERIOD_PATTERN, 1)
    month = F.regexp_extract(p, ARCHIVE_PERIOD_PATTERN, 2)
    return (
        F.when(year != "", year.cast("int")),
        F.when(month != "", month.cast("int")),
    )


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, so periods compare and subtract as integers."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + m


def _pattern_for(data_type: T.DataType) -> str | None:
    if isinstance(data_type, T.DoubleType):
        return DECIMAL_PATTERN
    if isinstance(data_type, T.IntegerType):
        return INTEGER_PATTERN
    if isinstance(data_type, T.DateType):
        return DATE_PATTERN
    return None


def parse_field(text: Column, data_type: T.DataType) -> Column:
    """Type one CSV text field leniently.

    Strings are kept as read.  Numbers and dates become NULL when the field
    is empty or not in the accepted form (``oops``, ``12..0``, ``NaN?``),
    and also when they overflow the type or name an impossible date.
    """
    pattern = _pattern_for(data_type)
    if pattern is None:
        return text
    if isinstance(data_type, T.DateType):
        typed = F.try_to_date(text, "yyyy-MM-dd")
    else:
        typed = text.try_cast(data_type)
    return F.when(text.rlike(pattern), typed)


def is_bad_field(text: Column, data_type: T.DataType) -> Column:
    """True for a non-empty field that a lenient load would turn into NULL."""
    pattern = _pattern_for(data_type)
    if pattern is None:
        return F.lit(False)
    return (text != "") & parse_field(text, data_type).isNull()


def flight_day_epoch_seconds(flight_date: Column | str, days_after: int = 0) -> Column:
    """Seconds since the epoch of 00:00 UTC, ``days_after`` days after a date.

    Works on epoch numbers, so the result does not depend on the session
    time zone.
    """
    d = F.col(flight_date) if isinstance(flight_date, str) else flight_date
    return (F.unix_date(d).cast("long") + F.lit(days_after)) * F.lit(86400)


def scheduled_departure(flight_date: Column | str, crs_dep_time: Column | str) -> Column:
    """Local scheduled departure as TIMESTAMP_NTZ from a date and an hhmm integer.

    ``2400`` is read as midnight at the end of the day.
    """
    d = F.col(flight_date) if isinstance(flight_date, str) else flight_date
    t = F.col(crs_dep_time) if isinstance(crs_dep_time, str) else crs_dep_time
    minutes = F.floor(t / 100) * 60 + F.pmod(t, F.lit(100))
    return F.timestamp_add("MINUTE", minutes, d.cast("timestamp_ntz"))
