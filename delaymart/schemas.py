"""Column definitions of the flight tables, the lookups and the rollup tables.

Types are declared, never inferred, so a load cannot silently change them
between runs.  Output names keep the historical spelling ``airlane`` because
downstream dashboards read those columns by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 flight columns of a monthly CSV file, in the standard header order,
# with their Spark types.
FLIGHT_FIELDS: list[tuple[str, T.DataType]] = [
    ("Year", T.IntegerType()),
    ("Quarter", T.IntegerType()),
    ("Month", T.IntegerType()),
    ("DayofMonth", T.IntegerType()),
    ("DayOfWeek", T.IntegerType()),
    ("FlightDate", T.DateType()),
    ("Reporting_Airline", T.StringType()),
    ("Tail_Number", T.StringType()),
    ("Flight_Number_Reporting_Airline", T.IntegerType()),
    ("OriginAirportID", T.IntegerType()),
    ("Origin", T.StringType()),
    ("OriginCityName", T.StringType()),
    ("DestAirportID", T.IntegerType()),
    ("Dest", T.StringType()),
    ("DestCityName", T.StringType()),
    ("CRSDepTime", T.IntegerType()),
    ("DepDelay", T.DoubleType()),
    ("DepDelayMinutes", T.DoubleType()),
    ("ArrDelay", T.DoubleType()),
    ("ArrDelayMinutes", T.DoubleType()),
    ("Cancelled", T.DoubleType()),
    ("Diverted", T.DoubleType()),
    ("Distance", T.DoubleType()),
]
FLIGHT_COLUMNS: list[str] = [name for name, _ in FLIGHT_FIELDS]
FLIGHT_TYPES: dict[str, T.DataType] = dict(FLIGHT_FIELDS)

# A monthly CSV header as published: the 23 columns and an unnamed trailing
# column left by the comma that ends every line.
STANDARD_HEADER: list[str] = FLIGHT_COLUMNS + [""]

# Columns the landing step adds to every flight row.
LOAD_FIELDS: list[tuple[str, T.DataType]] = [
    ("load_year", T.IntegerType()),
    ("load_month", T.IntegerType()),
    ("landed_at", T.TimestampType()),
]
LANDED_FIELDS = FLIGHT_FIELDS + LOAD_FIELDS
LANDED_COLUMNS: list[str] = [name for name, _ in LANDED_FIELDS]
LANDED_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LANDED_FIELDS])
LOAD_PERIOD = ["load_year", "load_month"]

# The eleven columns the rollups read from a flight row.
ROLLUP_INPUT_COLUMNS: list[str] = [
    "Year", "Quarter", "Month", "FlightDate", "Reporting_Airline", "Tail_Number",
    "Flight_Number_Reporting_Airline", "OriginAirportID", "DestAirportID",
    "DepDelayMinutes", "ArrDelayMinutes",
]

# The enriched fact: codes replaced by names.
ENRICHED_COLUMNS: list[str] = [
    "Year", "Quarter", "Month", "FlightDate", "Flight_Number_Reporting_Airline",
    "Tail_Number", "airlane_name", "Origin_AirportName", "Dest_AirportName",
    "DepDelayMinutes", "ArrDelayMinutes",
]

# Daily rollups: calendar keys, one name, three measures.
CALENDAR_KEYS = ["FlightDate", "Year", "Month", "Quarter"]
MEASURES = ["n_flights", "total_mins_delay_arr", "total_mins_delay_dep"]

AIRLINE_NAME = "airlane_name"
ORIGIN_NAME = "Origin_AirportName"
DEST_NAME = "Dest_AirportName"

# Rollup kind -> (stored table name, name column in that table).
ROLLUP_TABLES: dict[str, tuple[str, str]] = {
    "airline": ("timeseries_agg_airlane", AIRLINE_NAME),
    "origin": ("timeseries_agg_orig_airport", ORIGIN_NAME),
    "dest": ("timeseries_agg_dest_airport", DEST_NAME),
}
ROLLUP_KINDS = list(ROLLUP_TABLES)


def rollup_columns(name_column: str) -> list[str]:
    """Column order of one stored daily rollup table."""
    return CALENDAR_KEYS + [name_column] + MEASURES


# One table holding all three rollups, told apart by ``rollup``.
UNIFIED_ROLLUP_COLUMNS = ["rollup"] + CALENDAR_KEYS + ["name"] + MEASURES

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])
