"""Jobs of the rollup pipeline: dimensions, joins, the enriched fact, the
three daily rollups, loads and sinks.

Each job takes a session and the folder holding the input tables and
returns a lazy DataFrame.  Jobs that write keep their tables in a fresh run
folder under the shared checkpoint folder and return what they wrote, read
back.  The ``*_SQL`` constants state each result as DuckDB SQL over the same
tables; the tests compare the jobs with them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.operators import enrich, rollups
from delaymart.plans import loads, sinks
from delaymart.plans.common import airport_name_sql, carriers_only, lookups, named_flights
from delaymart.schemas import AIRLINE_NAME, DEST_NAME, ORIGIN_NAME, ROLLUP_INPUT_COLUMNS
from delaymart.sources import tables
from delaymart.workspace import run_folder

log = logging.getLogger(__name__)

ROLLUP_READ = ["Year", "Quarter", "Month", "FlightDate", "ArrDelayMinutes", "DepDelayMinutes"]

# ---------------------------------------------------------------- dimensions

CARRIER_DIM_SQL = "SELECT Code AS airlane_id, Description AS airlane_name FROM carrier_lookup"


def carrier_dim(spark: SparkSession, root: str) -> DataFrame:
    """Airline dimension: carrier code and verbatim name, renamed for joining."""
    return enrich.carrier_dim(tables.read_carriers(spark, root))


AIRPORT_DIM_SQL = f"""
SELECT Code AS airport_id, Description, {airport_name_sql('Description')} AS Airport_name
FROM airport_lookup
"""


def airport_dim(spark: SparkSession, root: str) -> DataFrame:
    """Airport dimension: id, description and the name derived from it."""
    return enrich.airport_dim(tables.read_airports(spark, root))


LOOKUP_DUPLICATE_CODES_SQL = """
SELECT 'carrier' AS lookup, Code AS code, count(*) AS n_rows FROM carrier_lookup GROUP BY Code HAVING count(*) > 1
UNION ALL
SELECT 'airport', CAST(Code AS VARCHAR), count(*) FROM airport_lookup GROUP BY Code HAVING count(*) > 1
"""


def lookup_duplicate_codes(spark: SparkSession, root: str) -> DataFrame:
    """Pre-load validation: codes occurring more than once in either lookup."""
    return enrich.lookup_duplicate_codes(tables.read_carriers(spark, root), tables.read_airports(spark, root))


# --------------------------------------------------------------------- joins

_INPUT_COLS = ", ".join(f"f.{c}" for c in ROLLUP_INPUT_COLUMNS)

JOIN_CARRIER_SQL = f"""
SELECT {_INPUT_COLS}, c.Description AS airlane_name
FROM ontime_landed f LEFT JOIN carrier_lookup c ON f.Reporting_Airline = c.Code
"""


def join_carrier(spark: SparkSession, root: str) -> DataFrame:
    """Every landed flight with its airline name; unknown codes give NULL."""
    return named_flights(spark, root, ("airline",), ROLLUP_INPUT_COLUMNS).select(*ROLLUP_INPUT_COLUMNS, AIRLINE_NAME)


JOIN_ORIGIN_SQL = f"""
SELECT {_INPUT_COLS}, {airport_name_sql('a.Description')} AS Origin_AirportName
FROM ontime_landed f LEFT JOIN airport_lookup a ON f.OriginAirportID = a.Code
"""


def join_origin(spark: SparkSession, root: str) -> DataFrame:
    """Every landed flight with its origin airport name; unknown ids give NULL."""
    return named_flights(spark, root, ("origin",), ROLLUP_INPUT_COLUMNS).select(*ROLLUP_INPUT_COLUMNS, ORIGIN_NAME)


JOIN_DEST_SQL = f"""
SELECT {_INPUT_COLS}, {airport_name_sql('a.Description')} AS Dest_AirportName
FROM ontime_landed f LEFT JOIN airport_lookup a ON f.DestAirportID = a.Code
"""


def join_dest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed flight with its destination airport name; unknown ids give NULL."""
    return named_flights(spark, root, ("dest",), ROLLUP_INPUT_COLUMNS).select(*ROLLUP_INPUT_COLUMNS, DEST_NAME)


ENRICHED_SQL = f"""
SELECT f.Year, f.Quarter, f.Month, f.FlightDate, f.Flight_Number_Reporting_Airline, f.Tail_Number,
       c.Description AS airlane_name,
       {airport_name_sql('o.Description')} AS Origin_AirportName,
       {airport_name_sql('d.Description')} AS Dest_AirportName,
       f.DepDelayMinutes, f.ArrDelayMinutes
FROM ontime_landed f
LEFT JOIN carrier_lookup c ON f.Reporting_Airline = c.Code
LEFT JOIN airport_lookup o ON f.OriginAirportID = o.Code
LEFT JOIN airport_lookup d ON f.DestAirportID = d.Code
"""


ENRICHED_FLIGHTS_SQL = ENRICHED_SQL


def enriched_flights(spark: SparkSession, root: str) -> DataFrame:
    """The eleven-column enriched fact over every landed flight."""
    carriers, airports = lookups(spark, root)
    flights = tables.scan_history(tables.read_landed(spark, root))
    return enrich.enrich_flights(flights, carriers, airports)


# ------------------------------------------------------------------- rollups

ROLLUP_SQL = """
SELECT FlightDate, Year, Month, Quarter, {name},
       count(*) AS n_flights,
       sum(ArrDelayMinutes) AS total_mins_delay_arr,
       sum(DepDelayMinutes) AS total_mins_delay_dep
FROM ({enriched}) e
GROUP BY FlightDate, Year, Month, Quarter, {name}
"""

DAILY_BY_AIRLINE_SQL = ROLLUP_SQL.format(name="airlane_name", enriched=ENRICHED_SQL)
DAILY_BY_ORIGIN_SQL = ROLLUP_SQL.format(name="Origin_AirportName", enriched=ENRICHED_SQL)
DAILY_BY_DEST_SQL = ROLLUP_SQL.format(name="Dest_AirportName", enriched=ENRICHED_SQL)


def _daily(spark: SparkSession, root: str, role: str, name_column: str) -> DataFrame:
    named = named_flights(spark, root, (role,), ROLLUP_READ)
    return rollups.daily_rollup(named, name_column)


def daily_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Flights and arrival/departure delay minutes per airline and day."""
    return _daily(spark, root, "airline", AIRLINE_NAME)


def daily_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Flights and delay minutes per origin airport name and day."""
    return _daily(spark, root, "origin", ORIGIN_NAME)


def daily_by_dest(spark: SparkSession, root: str) -> DataFrame:
    """Flights and delay minutes per destination airport name and day."""
    return _daily(spark, root, "dest", DEST_NAME)


PREVIEW_ROLLUP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY FlightDate, Year, Month, Quarter, airlane_name NULLS LAST) AS INTEGER) AS rank,
       *
FROM ({DAILY_BY_AIRLINE_SQL}) r
ORDER BY rank
LIMIT 20
"""


def preview_rollup(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 rows of the daily airline rollup in key order, ranked."""
    return rollups.preview(daily_by_airline(spark, root), AIRLINE_NAME, 20)


# --------------------------------------------------------------------- scans

SCAN_HISTORY_SQL = f"SELECT {', '.join(ROLLUP_INPUT_COLUMNS)} FROM ontime_landed"


def scan_history(spark: SparkSession, root: str) -> DataFrame:
    """Every landed month as one table, the eleven rollup columns only."""
    return tables.scan_history(tables.read_landed(spark, root))


SCAN_MONTH_YEAR, SCAN_MONTH_MONTH = 2022, 3
SCAN_MONTH_SQL = (
    f"SELECT {', '.join(ROLLUP_INPUT_COLUMNS)} FROM ontime_landed "
    f"WHERE load_year = {SCAN_MONTH_YEAR} AND load_month = {SCAN_MONTH_MONTH}"
)


def scan_month(spark: SparkSession, root: str, year: int = SCAN_MONTH_YEAR, month: int = SCAN_MONTH_MONTH) -> DataFrame:
    """Rows of one landed monthly file (load period 2022-03 by default)."""
    return tables.scan_load_period(tables.read_landed(spark, root), year, month)


# --------------------------------------------------------------------- loads

def _union_rollups_sql(enriched: str) -> str:
    parts = []
    for kind, name in (("airline", "airlane_name"), ("origin", "Origin_AirportName"), ("dest", "Dest_AirportName")):
        parts.append(
            f"SELECT '{kind}' AS rollup, FlightDate, Year, Month, Quarter, {name} AS name, count(*) AS n_flights, "
            f"sum(ArrDelayMinutes) AS total_mins_delay_arr, sum(DepDelayMinutes) AS total_mins_delay_dep "
            f"FROM ({enriched}) e GROUP BY FlightDate, Year, Month, Quarter, {name}"
        )
    return "\nUNION ALL\n".join(parts)


FULL_REBUILD_SQL = _union_rollups_sql(ENRICHED_SQL)


def full_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Recompute the three daily rollup tables from every landed flight.

    Lookups are checked for repeated codes before anything is written; the
    three tables are then replaced and returned, read back, as one
    ``rollup``-tagged table.
    """
    warehouse = warehouse or run_folder(spark, "full_rebuild")
    flights = tables.scan_history(tables.read_landed(spark, root))
    loads.rebuild(flights, tables.read_carriers(spark, root), tables.read_airports(spark, root), warehouse)
    return loads.read_rollups(spark, warehouse)


INCREMENT_YEAR, INCREMENT_MONTH = 2023, 12
MONTHLY_INCREMENT_SQL = (
    f"SELECT * FROM ({FULL_REBUILD_SQL}) u WHERE Year = {INCREMENT_YEAR} AND Month = {INCREMENT_MONTH}"
)


def monthly_increment(
    spark: SparkSession,
    root: str,
    year: int = INCREMENT_YEAR,
    month: int = INCREMENT_MONTH,
    warehouse: str | None = None,
) -> DataFrame:
    """Recompute flight month (year, month) and replace only it in the three tables.

    Reads and computes only that month; the other months of the tables in
    ``warehouse`` stay as they are, a rerun changes nothing, and a new
    warehouse then holds just this month.  Returns the month read back.
    Late rows of other months found in the month's file are reported by
    :func:`delaymart.plans.loads.late_rows_in_load_period`.
    """
    warehouse = warehouse or run_folder(spark, "monthly_increment")
    landed = tables.read_landed(spark, root)
    carriers, airports = tables.read_carriers(spark, root), tables.read_airports(spark, root)
    report = loads.load_month(tables.scan_history(landed), carriers, airports, warehouse, year, month)
    report.late_periods = loads.late_rows_in_load_period(landed, year, month)
    for y, m, n in report.late_periods:
        log.info("load period %d-%02d also carries %d row(s) of flight month %d-%02d", year, month, n, y, m)
    return loads.read_rollups(spark, warehouse).where((F.col("Year") == year) & (F.col("Month") == month))


SINK_OVERWRITE_SQL = DAILY_BY_AIRLINE_SQL


def sink_overwrite(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Overwrite a stored airline rollup table that already holds rows, and read it back.

    The table first holds what an earlier load wrote: the rollup of the
    files landed in the first load year only.  Overwriting it with the
    rollup of every landed flight must leave exactly the new rows.
    """
    warehouse = warehouse or run_folder(spark, "sink_overwrite")
    path = f"{warehouse}/timeseries_agg_airlane"
    landed = tables.read_landed(spark, root)
    carriers = carriers_only(spark, root)
    first_year = landed.agg(F.min("load_year")).first()[0]
    earlier = landed.where(F.col("load_year") == F.lit(first_year)).select(*ROLLUP_READ, "Reporting_Airline")
    sinks.overwrite_table(
        rollups.daily_rollup(enrich.attach_carrier(earlier, carriers), AIRLINE_NAME),
        path, partition_by=loads.ROLLUP_PARTITIONS,
    )
    sinks.overwrite_table(daily_by_airline(spark, root), path, partition_by=loads.ROLLUP_PARTITIONS)
    return loads.read_rollup_table(spark, warehouse, "airline")


SINK_APPEND_REPLAY_SQL = f"""
SELECT * FROM ({DAILY_BY_AIRLINE_SQL}) a WHERE NOT (Year = 2023 AND Month = 12)
UNION ALL
SELECT * FROM ({DAILY_BY_AIRLINE_SQL}) a WHERE Year = 2023 AND Month = 12
UNION ALL
SELECT * FROM ({DAILY_BY_AIRLINE_SQL}) a WHERE Year = 2023 AND Month = 12
"""


def sink_append_replay(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Append mode repeats what it adds: the 2023-12 increment appended twice doubles its rows."""
    warehouse = warehouse or run_folder(spark, "sink_append_replay")
    path = f"{warehouse}/timeseries_agg_airlane"
    result = daily_by_airline(spark, root)
    is_month = (F.col("Year") == INCREMENT_YEAR) & (F.col("Month") == INCREMENT_MONTH)
    sinks.overwrite_table(result.where(~is_month), path, partition_by=loads.ROLLUP_PARTITIONS)
    for _ in range(2):
        sinks.append_table(result.where(is_month), path, partition_by=loads.ROLLUP_PARTITIONS)
    return loads.read_rollup_table(spark, warehouse, "airline")


ROLLUP_RECONCILIATION_SQL = f"""
WITH r AS ({FULL_REBUILD_SQL}),
s AS (
  SELECT Year, Month,
         sum(CASE WHEN rollup = 'airline' THEN n_flights END) AS flights_airline,
         sum(CASE WHEN rollup = 'origin' THEN n_flights END) AS flights_origin,
         sum(CASE WHEN rollup = 'dest' THEN n_flights END) AS flights_dest
  FROM r GROUP BY Year, Month
),
f AS (SELECT Year, Month, count(*) AS n_rows, sum(ArrDelayMinutes) AS arr_total FROM ontime_landed GROUP BY Year, Month)
SELECT f.Year, f.Month, f.n_rows,
       CAST(s.flights_airline AS BIGINT) AS flights_airline,
       CAST(s.flights_origin AS BIGINT) AS flights_origin,
       CAST(s.flights_dest AS BIGINT) AS flights_dest,
       f.arr_total,
       (s.flights_airline = f.n_rows AND s.flights_origin = f.n_rows AND s.flights_dest = f.n_rows) AS consistent
FROM f JOIN s ON f.Year = s.Year AND f.Month = s.Month
"""


def rollup_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per month: flights counted by each rollup against the landed row count.

    The three rollups come from one aggregate over the named flights; the
    row count and arrival total come from the bare flights, before any
    join, so a join that multiplied or lost rows shows up as inconsistent.
    Loads make the same comparison and stop before they write
    (:func:`delaymart.plans.loads.check_rollups`).
    """
    carriers, airports = lookups(spark, root)
    flights = tables.scan_history(tables.read_landed(spark, root))
    unified = rollups.daily_rollups(enrich.attach_names(flights, carriers, airports))
    per_month = unified.groupBy("Year", "Month").agg(
        F.sum(F.when(F.col("rollup") == "airline", F.col("n_flights"))).alias("flights_airline"),
        F.sum(F.when(F.col("rollup") == "origin", F.col("n_flights"))).alias("flights_origin"),
        F.sum(F.when(F.col("rollup") == "dest", F.col("n_flights"))).alias("flights_dest"),
    )
    rows = flights.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("ArrDelayMinutes").alias("arr_total")
    )
    same_month = rows["Year"].eqNullSafe(per_month["Year"]) & rows["Month"].eqNullSafe(per_month["Month"])
    joined = rows.join(per_month, same_month, "left")
    return joined.select(
        rows["Year"], rows["Month"], "n_rows", "flights_airline", "flights_origin", "flights_dest", "arr_total",
        (
            F.coalesce(
                (F.col("flights_airline") == F.col("n_rows"))
                & (F.col("flights_origin") == F.col("n_rows"))
                & (F.col("flights_dest") == F.col("n_rows")),
                F.lit(False),
            )
        ).alias("consistent"),
    )


MONTHLY_FROM_DAILY_SQL = f"""
SELECT rollup, Year, Month, name, CAST(sum(n_flights) AS BIGINT) AS n_flights,
       sum(total_mins_delay_arr) AS total_mins_delay_arr, sum(total_mins_delay_dep) AS total_mins_delay_dep,
       count(DISTINCT FlightDate) AS n_days
FROM ({FULL_REBUILD_SQL}) d GROUP BY rollup, Year, Month, name
"""


def monthly_from_daily(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Monthly figures per rollup and name, summed from the stored daily tables.

    Runs a full rebuild, then reads only the three small daily tables: the
    monthly dashboard view never rescans flights.  ``n_days`` counts the
    days with flights.
    """
    warehouse = warehouse or run_folder(spark, "monthly_from_daily")
    full_rebuild(spark, root, warehouse)
    return rollups.monthly_from_daily(loads.read_rollups(spark, warehouse))
