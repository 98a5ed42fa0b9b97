"""Dashboard and data-quality reports over flight rows.

All of them are single aggregates (partial, map-side, then final), with at
most a window over the already aggregated rows, so a hot airline or hub
never lands whole in one task.  Counts include repeated rows; sums skip
NULLs and are NULL when every value is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaymart.functions import month_index
from delaymart.operators.periods import period_range
from delaymart.operators.shares import dealt
from delaymart.schemas import AIRLINE_NAME, DEST_NAME, LANDED_COLUMNS, ORIGIN_NAME


def _ratio(num, den):
    return F.when(den > 0, num / den)


def monthly_by_airline(named: DataFrame) -> DataFrame:
    """Flights, cancellations, delay totals and mean recorded arrival delay per airline and month."""
    agg = named.groupBy("Year", "Month", AIRLINE_NAME).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("Cancelled") == 1.0).alias("n_cancelled"),
        F.sum("ArrDelayMinutes").alias("total_mins_delay_arr"),
        F.sum("DepDelayMinutes").alias("total_mins_delay_dep"),
        F.count("ArrDelayMinutes").alias("_n_arr"),
    )
    return agg.select(
        "Year", "Month", AIRLINE_NAME, "n_flights", "n_cancelled", "total_mins_delay_arr",
        "total_mins_delay_dep", _ratio(F.col("total_mins_delay_arr"), F.col("_n_arr")).alias("mean_arr_delay"),
    )


def cancellations_daily(named: DataFrame) -> DataFrame:
    """Cancellations and diversions per airline and day, with the cancelled share."""
    agg = named.groupBy("FlightDate", AIRLINE_NAME).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count_if(F.col("Cancelled") == 1.0).alias("n_cancelled"),
        F.count_if(F.col("Diverted") == 1.0).alias("n_diverted"),
    )
    return agg.withColumn("cancel_rate", F.col("n_cancelled") / F.col("n_flights"))


def on_time_rate(named: DataFrame) -> DataFrame:
    """Share of arrived flights less than 15 minutes late, per airline and month."""
    arrived = (F.col("Cancelled") == 0.0) & (F.col("Diverted") == 0.0) & F.col("ArrDelayMinutes").isNotNull()
    agg = named.groupBy("Year", "Month", AIRLINE_NAME).agg(
        F.count_if(arrived).alias("n_arrived"),
        F.count_if(arrived & (F.col("ArrDelayMinutes") < 15)).alias("n_on_time"),
    )
    return agg.withColumn("on_time_rate", _ratio(F.col("n_on_time"), F.col("n_arrived")))


def hourly_departure_profile(named: DataFrame) -> DataFrame:
    """Share of departures delayed 15 minutes or more per airline and scheduled hour."""
    agg = named.groupBy(AIRLINE_NAME, F.floor(F.col("CRSDepTime") / 100).cast("int").alias("dep_hour")).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("DepDelayMinutes").alias("n_recorded"),
        F.count_if(F.col("DepDelayMinutes") >= 15).alias("n_delayed"),
    )
    return agg.withColumn("delayed_share", _ratio(F.col("n_delayed"), F.col("n_recorded")))


def quarter_pivot(named: DataFrame) -> DataFrame:
    """Flights per year and airline with one column per stored quarter."""
    counts = [F.count_if(F.col("Quarter") == q).alias(f"q{q}_flights") for q in (1, 2, 3, 4)]
    agg = named.groupBy("Year", AIRLINE_NAME).agg(*counts)
    total = sum((F.col(f"q{q}_flights") for q in (1, 2, 3, 4)), F.lit(0))
    return agg.withColumn("total_flights", total.cast("long"))


def airline_origin_cube(named: DataFrame) -> DataFrame:
    """Monthly departure delay by airline and origin with every subtotal.

    Grouping sets (both names, airline only, origin only, neither) inside
    each month; ``level`` tells a rolled-up NULL from a real NULL name.
    """
    keys = ["Year", "Month", AIRLINE_NAME, ORIGIN_NAME]
    sets = [keys, keys[:3], keys[:2] + [ORIGIN_NAME], keys[:2]]
    agg = named.groupingSets(sets, *keys).agg(
        F.grouping(AIRLINE_NAME).alias("_ga"),
        F.grouping(ORIGIN_NAME).alias("_go"),
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("DepDelayMinutes").alias("total_mins_delay_dep"),
    )
    level = (
        F.when((F.col("_ga") == 0) & (F.col("_go") == 0), "both")
        .when(F.col("_ga") == 0, "airline")
        .when(F.col("_go") == 0, "origin")
        .otherwise("all")
    )
    return agg.select("Year", "Month", level.alias("level"), AIRLINE_NAME, ORIGIN_NAME, "n_flights", "total_mins_delay_dep")


def delay_share_by_carrier_origin(named: DataFrame) -> DataFrame:
    """Each airline's share of an origin's yearly departure delay minutes.

    The window runs over the aggregated (year, origin, airline) rows, a few
    per origin, not over flights.
    """
    agg = named.groupBy("Year", ORIGIN_NAME, AIRLINE_NAME).agg(F.sum("DepDelayMinutes").alias("total_mins_delay_dep"))
    origin_total = F.sum("total_mins_delay_dep").over(Window.partitionBy("Year", ORIGIN_NAME))
    return agg.withColumn("share", _ratio(F.col("total_mins_delay_dep"), origin_total))


def route_daily(named: DataFrame) -> DataFrame:
    """Flights and delay minutes per day and named route."""
    return named.groupBy("FlightDate", ORIGIN_NAME, DEST_NAME).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("ArrDelayMinutes").alias("total_mins_delay_arr"),
        F.sum("DepDelayMinutes").alias("total_mins_delay_dep"),
    )


def landing_lag(landed: DataFrame) -> DataFrame:
    """Per landed monthly file: rows, late rows of earlier months, landing times."""
    late = month_index("Year", "Month") < month_index("load_year", "load_month")
    return landed.groupBy("load_year", "load_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(late).alias("n_late"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )


def stray_rows(landed: DataFrame) -> DataFrame:
    """Rows whose flight month differs from the load period of their file."""
    lag = month_index("load_year", "load_month") - month_index("Year", "Month")
    return (
        landed.where(lag != 0)
        .groupBy("load_year", "load_month", "Year", "Month")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(lag).cast("int").alias("max_lag_months"))
    )


CALENDAR_CHECKS = [
    ("Year", lambda d: F.year(d)),
    ("Quarter", lambda d: F.quarter(d)),
    ("Month", lambda d: F.month(d)),
    ("DayofMonth", lambda d: F.dayofmonth(d)),
    ("DayOfWeek", lambda d: F.weekday(d) + 1),
]


def calendar_mismatch(landed: DataFrame) -> DataFrame:
    """Per calendar column, rows whose value disagrees with FlightDate (Monday = 1)."""
    d = F.col("FlightDate")
    counts = landed.agg(
        *[F.count_if(~F.col(c).eqNullSafe(fn(d))).alias(c) for c, fn in CALENDAR_CHECKS]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n_bad")) for c, _ in CALENDAR_CHECKS])
    return counts.select(F.inline(pairs))


def unmatched_codes(landed: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """Codes used by flights but absent from the lookups, with usage figures.

    One scan counts the flights per role and code; the anti-join then sees
    codes, not flights.
    """
    used = F.array(
        *[F.struct(F.lit(role).alias("role"), F.lit(lookup).alias("lookup"), F.col(c).cast("string").alias("code"))
          for role, lookup, c in (("carrier", "carrier", "Reporting_Airline"), ("origin", "airport", "OriginAirportID"),
                                  ("dest", "airport", "DestAirportID"))]
    )
    usage = landed.select("FlightDate", F.inline(used)).groupBy("role", "lookup", "code").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.min("FlightDate").alias("first_date"),
        F.max("FlightDate").alias("last_date"),
    )
    known = carriers.select(F.lit("carrier").alias("lookup"), F.col("Code").alias("code")).unionByName(
        airports.select(F.lit("airport").alias("lookup"), F.col("Code").cast("string").alias("code"))
    )
    return usage.join(known, ["lookup", "code"], "left_anti").select("role", "code", "n_flights", "first_date", "last_date")


def duplicate_rows(landed: DataFrame) -> DataFrame:
    """Exact repeated rows per landed file (all columns equal, NULL equal to NULL).

    Hardly any rows repeat, so a task keeps nearly all of its rows in memory.
    They are dealt in bounded shares first, by the columns that Spark groups as
    they are stored (it normalizes doubles), so that they are shuffled once.
    """
    stored = [c for c, t in landed.select(*LANDED_COLUMNS).dtypes if t not in ("double", "float")]
    per_row = dealt(landed, *stored).groupBy(*LANDED_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = per_row.groupBy("load_year", "load_month").agg(
        F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    return per_file.select(
        "load_year", "load_month", F.col("n_rows").cast("long").alias("n_rows"), "n_distinct",
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeats"),
    )


def missing_load_periods(spark, landed: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Months of a range with no landed file, and how many flights of them came later."""
    present = landed.select("load_year", "load_month").distinct()
    missing = period_range(spark, first, last).join(present, ["load_year", "load_month"], "left_anti")
    flown = landed.groupBy(F.col("Year").alias("load_year"), F.col("Month").alias("load_month")).agg(
        F.count(F.lit(1)).alias("n_flight_rows")
    )
    return missing.join(flown, ["load_year", "load_month"], "left").select(
        "load_year", "load_month", F.coalesce("n_flight_rows", F.lit(0)).cast("long").alias("n_flight_rows")
    )


def filled_daily_airline(named: DataFrame) -> DataFrame:
    """Daily flights and delay minutes per airline, with zero-flight days filled in.

    Every day from an airline's first to its last flying day gets a row; a
    day without flights has ``n_flights`` 0 and NULL delay totals.  Dates
    are generated per airline from its own span (one row per airline before
    exploding), so the output is airlines times days, never flights.
    """
    daily = named.groupBy(AIRLINE_NAME, "FlightDate").agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("ArrDelayMinutes").alias("total_mins_delay_arr"),
        F.sum("DepDelayMinutes").alias("total_mins_delay_dep"),
    )
    spans = daily.groupBy(AIRLINE_NAME).agg(F.min("FlightDate").alias("_first"), F.max("FlightDate").alias("_last"))
    calendar = spans.select(
        F.col(AIRLINE_NAME).alias("_name"), F.explode(F.sequence("_first", "_last")).alias("_date")
    )
    cond = F.col("_name").eqNullSafe(F.col(AIRLINE_NAME)) & (F.col("_date") == F.col("FlightDate"))
    joined = calendar.join(daily, cond, "left")
    return joined.select(
        F.col("_name").alias(AIRLINE_NAME), F.col("_date").alias("FlightDate"),
        F.coalesce(F.col("n_flights"), F.lit(0)).alias("n_flights"),
        "total_mins_delay_arr", "total_mins_delay_dep",
    )


# Arrival delay buckets in minutes, lower bounds inclusive: on time (under
# 15), then 15-29, 30-59, 60-119, 120-179 and 180 or more.
DELAY_BUCKETS = [(0, "under_15"), (15, "15_29"), (30, "30_59"), (60, "60_119"), (120, "120_179"), (180, "180_plus")]


def arrival_delay_histogram(named: DataFrame) -> DataFrame:
    """Recorded arrival delays per airline and month, counted in delay buckets."""
    arr = F.col("ArrDelayMinutes")
    counts = []
    for i, (low, label) in enumerate(DELAY_BUCKETS):
        high = DELAY_BUCKETS[i + 1][0] if i + 1 < len(DELAY_BUCKETS) else None
        cond = arr >= low if i else arr < DELAY_BUCKETS[1][0]
        if i and high is not None:
            cond = cond & (arr < high)
        counts.append(F.count_if(cond).alias(f"n_{label}"))
    return named.groupBy("Year", "Month", AIRLINE_NAME).agg(
        F.count("ArrDelayMinutes").alias("n_recorded"), *counts
    )


def route_service_periods(flights: DataFrame) -> DataFrame:
    """Unbroken runs of months in which an airline flew a route.

    Flights are first counted per airline, route and month.  Months are then
    numbered among those for which any flight was landed, so a month that was
    never landed does not end a run, and a run is a stretch of months whose
    number rises with their rank.
    """
    route = ["Reporting_Airline", "OriginAirportID", "DestAirportID"]
    flown = F.coalesce(F.col("Cancelled") != 1, F.lit(True))
    monthly = flights.groupBy(*route, (F.col("Year") * 100 + F.col("Month")).alias("month")).agg(F.count_if(flown).alias("n"))
    # One row per calendar month: small enough for one task and for every other.
    numbered = monthly.select("month").distinct().withColumn("number", F.row_number().over(Window.orderBy("month")))
    runs = (
        monthly.where("n > 0")
        .join(F.broadcast(numbered.withColumnRenamed("month", "known")), F.col("month").eqNullSafe(F.col("known")))
        .withColumn("run", F.col("number") - F.row_number().over(Window.partitionBy(*route).orderBy("number")))
    )
    return (
        runs.groupBy(*route, "run")
        .agg(
            F.min("month").cast("int").alias("first_month"), F.max("month").cast("int").alias("last_month"),
            F.count(F.lit(1)).alias("n_months"), F.sum("n").alias("n_flights"),
        )
        .drop("run")
    )
