"""Helpers the job functions share: validated lookups and named flight rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaymart.operators.enrich import attach_names, prepare_lookup, prepare_lookups
from delaymart.sources.tables import read_airports, read_carriers, read_landed

# DuckDB expression for an airport name, used by the SQL that states what
# the jobs return: the piece between the first and second ':' with U+0020
# spaces trimmed; NULL without a colon.
AIRPORT_NAME_DUCKDB = "CASE WHEN strpos({d}, ':') > 0 THEN trim(split_part({d}, ':', 2), ' ') END"


def airport_name_sql(column: str) -> str:
    return AIRPORT_NAME_DUCKDB.format(d=column)


def lookups(spark: SparkSession, root: str, check_unique: bool = True) -> tuple[DataFrame, DataFrame]:
    """Both lookups, validated and marked for broadcast when they fit."""
    return prepare_lookups(read_carriers(spark, root), read_airports(spark, root), check_unique=check_unique)


def carriers_only(spark: SparkSession, root: str) -> DataFrame:
    return prepare_lookup(read_carriers(spark, root), "carrier")


def airports_only(spark: SparkSession, root: str) -> DataFrame:
    return prepare_lookup(read_airports(spark, root), "airport")


def named_flights(spark: SparkSession, root: str, roles: tuple[str, ...], columns: list[str] | None = None) -> DataFrame:
    """Landed flights with the names of the requested roles attached.

    ``columns`` narrows the flight columns first, so only those are read.
    """
    landed = read_landed(spark, root)
    if columns is not None:
        keys = {"airline": "Reporting_Airline", "origin": "OriginAirportID", "dest": "DestAirportID"}
        needed = list(dict.fromkeys(columns + [keys[r] for r in roles]))
        landed = landed.select(*needed)
    needs_airports = "origin" in roles or "dest" in roles
    if "airline" in roles and needs_airports:
        carriers, airports = lookups(spark, root)
    else:
        carriers = carriers_only(spark, root) if "airline" in roles else None
        airports = airports_only(spark, root) if needs_airports else None
    return attach_names(landed, carriers, airports, roles)
