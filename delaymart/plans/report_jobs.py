"""Dashboard, data-quality, ranking and aircraft reports over the landed flights.

Each job reads only the columns it needs (Catalyst prunes the Parquet
scan), attaches only the names it reports, and aggregates once.  The
``*_SQL`` constants state each result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaymart.operators import reports, tails, windows
from delaymart.plans.common import airport_name_sql, named_flights
from delaymart.sources import tables

# Landed flights with all three names, for the statements below.
NAMED_SQL = f"""
SELECT f.*, c.Description AS airlane_name,
       {airport_name_sql('o.Description')} AS Origin_AirportName,
       {airport_name_sql('d.Description')} AS Dest_AirportName
FROM ontime_landed f
LEFT JOIN carrier_lookup c ON f.Reporting_Airline = c.Code
LEFT JOIN airport_lookup o ON f.OriginAirportID = o.Code
LEFT JOIN airport_lookup d ON f.DestAirportID = d.Code
"""


def _with_named(body: str) -> str:
    return f"WITH n AS ({NAMED_SQL})\n{body}"


# ------------------------------------------------------------ dashboards

MONTHLY_BY_AIRLINE_SQL = _with_named("""
SELECT Year, Month, airlane_name, count(*) AS n_flights,
       count(*) FILTER (WHERE Cancelled = 1.0) AS n_cancelled,
       sum(ArrDelayMinutes) AS total_mins_delay_arr, sum(DepDelayMinutes) AS total_mins_delay_dep,
       CASE WHEN count(ArrDelayMinutes) > 0 THEN sum(ArrDelayMinutes) / count(ArrDelayMinutes) END AS mean_arr_delay
FROM n GROUP BY Year, Month, airlane_name
""")


def monthly_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flights, cancellations, delay totals and mean arrival delay per airline."""
    cols = ["Year", "Month", "Cancelled", "ArrDelayMinutes", "DepDelayMinutes"]
    return reports.monthly_by_airline(named_flights(spark, root, ("airline",), cols))


CANCELLATIONS_DAILY_SQL = _with_named("""
SELECT FlightDate, airlane_name, count(*) AS n_flights,
       count(*) FILTER (WHERE Cancelled = 1.0) AS n_cancelled,
       count(*) FILTER (WHERE Diverted = 1.0) AS n_diverted,
       count(*) FILTER (WHERE Cancelled = 1.0) / count(*) AS cancel_rate
FROM n GROUP BY FlightDate, airlane_name
""")


def cancellations_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily cancellations and diversions per airline with the cancelled share."""
    return reports.cancellations_daily(named_flights(spark, root, ("airline",), ["FlightDate", "Cancelled", "Diverted"]))


ON_TIME_RATE_AIRLINE_MONTH_SQL = _with_named("""
SELECT Year, Month, airlane_name,
       count(*) FILTER (WHERE Cancelled = 0.0 AND Diverted = 0.0 AND ArrDelayMinutes IS NOT NULL) AS n_arrived,
       count(*) FILTER (WHERE Cancelled = 0.0 AND Diverted = 0.0 AND ArrDelayMinutes < 15) AS n_on_time,
       CASE WHEN n_arrived > 0 THEN n_on_time / n_arrived END AS on_time_rate
FROM n GROUP BY Year, Month, airlane_name
""")


def on_time_rate_airline_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly share of arrivals less than 15 minutes late, per airline."""
    cols = ["Year", "Month", "Cancelled", "Diverted", "ArrDelayMinutes"]
    return reports.on_time_rate(named_flights(spark, root, ("airline",), cols))


HOURLY_DEPARTURE_PROFILE_SQL = _with_named("""
SELECT airlane_name, CAST(CRSDepTime // 100 AS INTEGER) AS dep_hour, count(*) AS n_flights,
       count(DepDelayMinutes) AS n_recorded,
       count(*) FILTER (WHERE DepDelayMinutes >= 15) AS n_delayed,
       CASE WHEN count(DepDelayMinutes) > 0 THEN n_delayed / n_recorded END AS delayed_share
FROM n GROUP BY airlane_name, dep_hour
""")


def hourly_departure_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of departures delayed 15+ minutes per airline and scheduled hour."""
    return reports.hourly_departure_profile(
        named_flights(spark, root, ("airline",), ["CRSDepTime", "DepDelayMinutes"])
    )


QUARTER_PIVOT_AIRLINE_SQL = _with_named("""
SELECT Year, airlane_name,
       count(*) FILTER (WHERE Quarter = 1) AS q1_flights, count(*) FILTER (WHERE Quarter = 2) AS q2_flights,
       count(*) FILTER (WHERE Quarter = 3) AS q3_flights, count(*) FILTER (WHERE Quarter = 4) AS q4_flights,
       q1_flights + q2_flights + q3_flights + q4_flights AS total_flights
FROM n GROUP BY Year, airlane_name
""")


def quarter_pivot_airline(spark: SparkSession, root: str) -> DataFrame:
    """Flights per year and airline, one column per quarter."""
    return reports.quarter_pivot(named_flights(spark, root, ("airline",), ["Year", "Quarter"]))


AIRLINE_ORIGIN_CUBE_SQL = _with_named("""
SELECT Year, Month,
       CASE WHEN grouping(airlane_name) = 0 AND grouping(Origin_AirportName) = 0 THEN 'both'
            WHEN grouping(airlane_name) = 0 THEN 'airline'
            WHEN grouping(Origin_AirportName) = 0 THEN 'origin' ELSE 'all' END AS level,
       airlane_name, Origin_AirportName, count(*) AS n_flights, sum(DepDelayMinutes) AS total_mins_delay_dep
FROM n
GROUP BY GROUPING SETS ((Year, Month, airlane_name, Origin_AirportName), (Year, Month, airlane_name),
                        (Year, Month, Origin_AirportName), (Year, Month))
""")


def airline_origin_cube(spark: SparkSession, root: str) -> DataFrame:
    """Monthly departure delay by airline and origin with every subtotal."""
    return reports.airline_origin_cube(
        named_flights(spark, root, ("airline", "origin"), ["Year", "Month", "DepDelayMinutes"])
    )


DELAY_SHARE_BY_CARRIER_ORIGIN_SQL = _with_named("""
SELECT Year, Origin_AirportName, airlane_name, total_mins_delay_dep,
       CASE WHEN denom > 0 THEN total_mins_delay_dep / denom END AS share
FROM (SELECT Year, Origin_AirportName, airlane_name, sum(DepDelayMinutes) AS total_mins_delay_dep,
             sum(sum(DepDelayMinutes)) OVER (PARTITION BY Year, Origin_AirportName) AS denom
      FROM n GROUP BY Year, Origin_AirportName, airlane_name) g
""")


def delay_share_by_carrier_origin(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of an origin airport's yearly departure delay minutes."""
    return reports.delay_share_by_carrier_origin(
        named_flights(spark, root, ("airline", "origin"), ["Year", "DepDelayMinutes"])
    )


ROUTE_DAILY_SQL = _with_named("""
SELECT FlightDate, Origin_AirportName, Dest_AirportName, count(*) AS n_flights,
       sum(ArrDelayMinutes) AS total_mins_delay_arr, sum(DepDelayMinutes) AS total_mins_delay_dep
FROM n GROUP BY FlightDate, Origin_AirportName, Dest_AirportName
""")


def route_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily flights and delay minutes per route, named by its airports."""
    return reports.route_daily(
        named_flights(spark, root, ("origin", "dest"), ["FlightDate", "ArrDelayMinutes", "DepDelayMinutes"])
    )


# ----------------------------------------------------------- data quality

LANDING_LAG_REPORT_SQL = """
SELECT load_year, load_month, count(*) AS n_rows,
       count(*) FILTER (WHERE Year * 12 + Month < load_year * 12 + load_month) AS n_late,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM ontime_landed GROUP BY load_year, load_month
"""


def landing_lag_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed monthly file: rows, late rows of earlier months, landing times."""
    return reports.landing_lag(tables.read_landed(spark, root))


STRAY_ROWS_BY_PERIOD_SQL = """
SELECT load_year, load_month, Year, Month, count(*) AS n_rows,
       CAST(max((load_year * 12 + load_month) - (Year * 12 + Month)) AS INTEGER) AS max_lag_months
FROM ontime_landed WHERE Year <> load_year OR Month <> load_month
GROUP BY load_year, load_month, Year, Month
"""


def stray_rows_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Rows that arrived in another month's file, per load period and flight month."""
    return reports.stray_rows(tables.read_landed(spark, root))


CALENDAR_MISMATCH_SQL = """
SELECT * FROM (
  SELECT 'Year' AS column, count(*) FILTER (WHERE Year IS DISTINCT FROM year(FlightDate)) AS n_bad FROM ontime_landed
  UNION ALL SELECT 'Quarter', count(*) FILTER (WHERE Quarter IS DISTINCT FROM quarter(FlightDate)) FROM ontime_landed
  UNION ALL SELECT 'Month', count(*) FILTER (WHERE Month IS DISTINCT FROM month(FlightDate)) FROM ontime_landed
  UNION ALL SELECT 'DayofMonth', count(*) FILTER (WHERE DayofMonth IS DISTINCT FROM day(FlightDate)) FROM ontime_landed
  UNION ALL SELECT 'DayOfWeek', count(*) FILTER (WHERE DayOfWeek IS DISTINCT FROM isodow(FlightDate)) FROM ontime_landed
)
"""


def calendar_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar column, rows disagreeing with FlightDate."""
    return reports.calendar_mismatch(tables.read_landed(spark, root))


UNMATCHED_CODES_SQL = """
SELECT 'carrier' AS role, Reporting_Airline AS code, count(*) AS n_flights, min(FlightDate) AS first_date, max(FlightDate) AS last_date
FROM ontime_landed f WHERE NOT EXISTS (SELECT 1 FROM carrier_lookup c WHERE c.Code = f.Reporting_Airline)
GROUP BY Reporting_Airline
UNION ALL
SELECT 'origin', CAST(OriginAirportID AS VARCHAR), count(*), min(FlightDate), max(FlightDate)
FROM ontime_landed f WHERE NOT EXISTS (SELECT 1 FROM airport_lookup a WHERE a.Code = f.OriginAirportID)
GROUP BY OriginAirportID
UNION ALL
SELECT 'dest', CAST(DestAirportID AS VARCHAR), count(*), min(FlightDate), max(FlightDate)
FROM ontime_landed f WHERE NOT EXISTS (SELECT 1 FROM airport_lookup a WHERE a.Code = f.DestAirportID)
GROUP BY DestAirportID
"""


def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes flights use that the lookups lack, with how many flights use them."""
    landed = tables.read_landed(spark, root)
    return reports.unmatched_codes(landed, tables.read_carriers(spark, root), tables.read_airports(spark, root))


DUPLICATE_FLIGHT_ROWS_SQL = """
SELECT a.load_year, a.load_month, a.n_rows, d.n_distinct, a.n_rows - d.n_distinct AS n_repeats
FROM (SELECT load_year, load_month, count(*) AS n_rows FROM ontime_landed GROUP BY ALL) a
JOIN (SELECT load_year, load_month, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ontime_landed) GROUP BY ALL) d
USING (load_year, load_month)
"""


def duplicate_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per landed monthly file (a report; rollups keep them)."""
    return reports.duplicate_rows(tables.read_landed(spark, root))


HISTORY_FIRST, HISTORY_LAST = (2020, 1), (2023, 12)

MISSING_MONTHS_SQL = """
WITH p AS (SELECT CAST(y AS INTEGER) AS load_year, CAST(m AS INTEGER) AS load_month
           FROM range(2020, 2024) t(y), range(1, 13) u(m))
SELECT p.load_year, p.load_month,
       (SELECT count(*) FROM ontime_landed f WHERE f.Year = p.load_year AND f.Month = p.load_month) AS n_flight_rows
FROM p WHERE NOT EXISTS (SELECT 1 FROM ontime_landed f WHERE f.load_year = p.load_year AND f.load_month = p.load_month)
"""


def missing_months(spark: SparkSession, root: str) -> DataFrame:
    """Months of the 2020-01..2023-12 history with no landed monthly file."""
    return reports.missing_load_periods(spark, tables.read_landed(spark, root), HISTORY_FIRST, HISTORY_LAST)


# --------------------------------------------------------------- rankings

AIRLINE_RANK_MONTH_SQL = _with_named("""
SELECT Year, Month, airlane_name, mean_arr_delay,
       CAST(dense_rank() OVER (PARTITION BY Year, Month ORDER BY mean_arr_delay) AS INTEGER) AS rank
FROM (SELECT Year, Month, airlane_name, sum(ArrDelayMinutes) / count(ArrDelayMinutes) AS mean_arr_delay
      FROM n WHERE airlane_name IS NOT NULL GROUP BY ALL HAVING count(ArrDelayMinutes) > 0) g
""")


def airline_rank_month(spark: SparkSession, root: str) -> DataFrame:
    """Airlines ranked within each month by mean recorded arrival delay."""
    return windows.airline_rank_month(named_flights(spark, root, ("airline",), ["Year", "Month", "ArrDelayMinutes"]))


YOY_AIRLINE_MONTH_SQL = _with_named("""
, g AS (SELECT Year, Month, airlane_name, count(*) AS n_flights, sum(ArrDelayMinutes) AS total_mins_delay_arr
        FROM n GROUP BY ALL)
SELECT c.Year, c.Month, c.airlane_name, c.n_flights, c.total_mins_delay_arr,
       p.n_flights AS prev_n_flights, p.total_mins_delay_arr AS prev_total_arr,
       c.n_flights / p.n_flights - 1 AS flights_change
FROM g c LEFT JOIN g p ON p.Year = c.Year - 1 AND p.Month = c.Month AND p.airlane_name IS NOT DISTINCT FROM c.airlane_name
""")


def yoy_airline_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly flights and arrival delay per airline against a year earlier."""
    return windows.yoy_airline_month(named_flights(spark, root, ("airline",), ["Year", "Month", "ArrDelayMinutes"]))


ROLLING_7DAY_AIRLINE_SQL = _with_named("""
SELECT airlane_name, FlightDate,
       CAST(sum(n) OVER w AS BIGINT) AS flights_7d, sum(arr) OVER w AS arr_7d
FROM (SELECT airlane_name, FlightDate, count(*) AS n, sum(ArrDelayMinutes) AS arr FROM n GROUP BY ALL) d
WINDOW w AS (PARTITION BY airlane_name ORDER BY FlightDate RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
""")


def rolling_7day_airline(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day flights and arrival delay per airline and flying day."""
    return windows.rolling_7day_airline(named_flights(spark, root, ("airline",), ["FlightDate", "ArrDelayMinutes"]))


TOP_DELAYED_ORIGINS_MONTH_SQL = _with_named("""
, g AS (SELECT Year, Month, Origin_AirportName, sum(DepDelayMinutes) AS total_mins_delay_dep, count(*) AS n_flights
        FROM n WHERE Origin_AirportName IS NOT NULL GROUP BY ALL HAVING sum(DepDelayMinutes) IS NOT NULL)
SELECT Year, Month, rank, Origin_AirportName, total_mins_delay_dep, n_flights FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY Year, Month ORDER BY total_mins_delay_dep DESC, Origin_AirportName) AS INTEGER) AS rank
  FROM g
) r WHERE rank <= 10
""")


def top_delayed_origins_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month, the ten origin airports with the most departure delay minutes."""
    return windows.top_delayed_origins_month(
        named_flights(spark, root, ("origin",), ["Year", "Month", "DepDelayMinutes"])
    )


# ----------------------------------------------------------------- aircraft

TAIL_DAILY_LEGS_SQL = """
SELECT Tail_Number, FlightDate, count(*) AS n_legs, count(DISTINCT Reporting_Airline) AS n_carriers,
       min(CRSDepTime) AS first_dep, max(CRSDepTime) AS last_dep,
       count(*) FILTER (WHERE Cancelled = 1.0) AS n_cancelled
FROM ontime_landed WHERE Tail_Number IS NOT NULL GROUP BY Tail_Number, FlightDate
"""


def tail_daily_legs(spark: SparkSession, root: str) -> DataFrame:
    """Legs flown per tail number per day, with carriers and schedule span."""
    return tails.tail_daily_legs(tables.read_landed(spark, root))


_LEGS_SQL = """
SELECT DISTINCT Tail_Number, FlightDate, CRSDepTime, Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID
FROM ontime_landed WHERE Tail_Number IS NOT NULL AND Cancelled = 0.0
"""

TAIL_ROTATION_BREAKS_SQL = f"""
SELECT Tail_Number, FlightDate, count(*) AS n_legs, count(*) FILTER (WHERE brk) AS n_breaks FROM (
  SELECT *, OriginAirportID <> lag(DestAirportID) OVER (
      PARTITION BY Tail_Number, FlightDate
      ORDER BY CRSDepTime, Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID) AS brk
  FROM ({_LEGS_SQL}) l
) x GROUP BY Tail_Number, FlightDate HAVING count(*) >= 2
"""


def tail_rotation_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft and day, legs not departing where the previous leg arrived."""
    return tails.tail_rotation_breaks(tables.read_landed(spark, root))


DELAY_PROPAGATION_CHAINS_SQL = """
WITH l AS (
  SELECT Tail_Number, FlightDate, CRSDepTime, Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID,
         coalesce(max(DepDelayMinutes) >= 15, false) AS delayed
  FROM ontime_landed WHERE Tail_Number IS NOT NULL AND Cancelled = 0.0
  GROUP BY ALL
), i AS (
  SELECT *, sum(CASE WHEN delayed THEN 0 ELSE 1 END) OVER (
      PARTITION BY Tail_Number, FlightDate
      ORDER BY CRSDepTime, Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island
  FROM l
), r AS (
  SELECT Tail_Number, FlightDate, island, count(*) AS legs, count(*) FILTER (WHERE delayed) AS run FROM i GROUP BY ALL
)
SELECT Tail_Number, FlightDate, CAST(sum(legs) AS BIGINT) AS n_legs, CAST(sum(run) AS BIGINT) AS n_delayed,
       CAST(max(run) AS BIGINT) AS longest_chain
FROM r GROUP BY Tail_Number, FlightDate
"""


def delay_propagation_chains(spark: SparkSession, root: str) -> DataFrame:
    """Per aircraft and day, the longest run of consecutive legs delayed 15+ minutes."""
    return tails.delay_propagation_chains(tables.read_landed(spark, root))


TAIL_SESSIONS_SQL = """
WITH l AS (
  SELECT DISTINCT Tail_Number,
         CAST(FlightDate AS TIMESTAMP) + to_minutes(CAST((CRSDepTime // 100) * 60 + CRSDepTime % 100 AS BIGINT)) AS ts,
         Flight_Number_Reporting_Airline, OriginAirportID, DestAirportID
  FROM ontime_landed WHERE Tail_Number IS NOT NULL AND Cancelled = 0.0
), g AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > INTERVAL 6 HOURS THEN 1 ELSE 0 END AS s
  FROM l WINDOW w AS (PARTITION BY Tail_Number ORDER BY ts)
), k AS (
  SELECT *, sum(s) OVER (PARTITION BY Tail_Number ORDER BY ts, s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM g
)
SELECT Tail_Number, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_legs
FROM k GROUP BY Tail_Number, sid
"""


def tail_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Duty sessions per aircraft, split by scheduled gaps over six hours."""
    return tails.tail_sessions(tables.read_landed(spark, root))


# -------------------------------------------------------- dashboard helpers

DAILY_AIRLINE_FILLED_SQL = _with_named("""
, d AS (SELECT airlane_name, FlightDate, count(*) AS n_flights, sum(ArrDelayMinutes) AS total_mins_delay_arr,
               sum(DepDelayMinutes) AS total_mins_delay_dep FROM n GROUP BY ALL),
s AS (SELECT airlane_name, min(FlightDate) AS f, max(FlightDate) AS l FROM d GROUP BY ALL),
c AS (SELECT airlane_name, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS FlightDate FROM s)
SELECT c.airlane_name, c.FlightDate, coalesce(d.n_flights, 0) AS n_flights, d.total_mins_delay_arr, d.total_mins_delay_dep
FROM c LEFT JOIN d ON c.airlane_name IS NOT DISTINCT FROM d.airlane_name AND c.FlightDate = d.FlightDate
""")


def daily_airline_filled(spark: SparkSession, root: str) -> DataFrame:
    """Daily airline series with zero-flight days filled in, for continuous charts."""
    return reports.filled_daily_airline(
        named_flights(spark, root, ("airline",), ["FlightDate", "ArrDelayMinutes", "DepDelayMinutes"])
    )


ARRIVAL_DELAY_HISTOGRAM_SQL = _with_named("""
SELECT Year, Month, airlane_name, count(ArrDelayMinutes) AS n_recorded,
       count(*) FILTER (WHERE ArrDelayMinutes < 15) AS n_under_15,
       count(*) FILTER (WHERE ArrDelayMinutes >= 15 AND ArrDelayMinutes < 30) AS n_15_29,
       count(*) FILTER (WHERE ArrDelayMinutes >= 30 AND ArrDelayMinutes < 60) AS n_30_59,
       count(*) FILTER (WHERE ArrDelayMinutes >= 60 AND ArrDelayMinutes < 120) AS n_60_119,
       count(*) FILTER (WHERE ArrDelayMinutes >= 120 AND ArrDelayMinutes < 180) AS n_120_179,
       count(*) FILTER (WHERE ArrDelayMinutes >= 180) AS n_180_plus
FROM n GROUP BY Year, Month, airlane_name
""")


def arrival_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Recorded arrival delays per airline and month in delay-length buckets."""
    return reports.arrival_delay_histogram(
        named_flights(spark, root, ("airline",), ["Year", "Month", "ArrDelayMinutes"])
    )


ROUTE_SERVICE_PERIODS_SQL = """
WITH known AS (
  SELECT Year * 100 + Month AS month, row_number() OVER (ORDER BY Year * 100 + Month) AS number
  FROM ontime_landed GROUP BY 1
),
flown AS (
  SELECT Reporting_Airline, OriginAirportID, DestAirportID, Year * 100 + Month AS month, count(*) AS n
  FROM ontime_landed WHERE Cancelled IS DISTINCT FROM 1 GROUP BY ALL
),
runs AS (
  SELECT f.*, k.number - row_number() OVER (
    PARTITION BY Reporting_Airline, OriginAirportID, DestAirportID ORDER BY k.number) AS run
  FROM flown f JOIN known k USING (month)
)
SELECT Reporting_Airline, OriginAirportID, DestAirportID, min(month) AS first_month, max(month) AS last_month,
       count(*) AS n_months, CAST(sum(n) AS BIGINT) AS n_flights
FROM runs GROUP BY Reporting_Airline, OriginAirportID, DestAirportID, run
"""


def route_service_periods(spark: SparkSession, root: str) -> DataFrame:
    """Runs of months in which each airline flew each route: launches, pauses and withdrawals."""
    return reports.route_service_periods(tables.read_landed(spark, root))
