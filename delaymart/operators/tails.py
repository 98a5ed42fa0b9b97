"""Aircraft (tail number) views: daily utilisation, rotations, delay chains,
duty sessions.

Order-dependent steps (previous leg, running counts) go through
:mod:`delaymart.operators.sequences`: ordinary tails or tail-days are
scanned with a window, while a tail number holding a large share of the
rows is range-partitioned over many tasks and stitched at the boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from delaymart.functions import scheduled_departure
from delaymart.operators.sequences import previous_values, running_total

LEG_KEY = ["CRSDepTime", "Flight_Number_Reporting_Airline", "OriginAirportID", "DestAirportID"]


def tail_daily_legs(landed: DataFrame) -> DataFrame:
    """Legs, carriers, schedule span and cancellations per tail and day."""
    return (
        landed.where(F.col("Tail_Number").isNotNull())
        .groupBy("Tail_Number", "FlightDate")
        .agg(
            F.count(F.lit(1)).alias("n_legs"),
            F.count_distinct("Reporting_Airline").alias("n_carriers"),
            F.min("CRSDepTime").alias("first_dep"),
            F.max("CRSDepTime").alias("last_dep"),
            F.count_if(F.col("Cancelled") == 1.0).alias("n_cancelled"),
        )
    )


def _flown_legs(landed: DataFrame) -> DataFrame:
    return landed.where(F.col("Tail_Number").isNotNull() & (F.col("Cancelled") == 0.0))


def tail_rotation_breaks(landed: DataFrame, hot_rows: int | None = None) -> DataFrame:
    """Per tail and day, legs that do not depart where the previous leg arrived."""
    legs = _flown_legs(landed).select("Tail_Number", "FlightDate", *LEG_KEY).distinct()
    legs = previous_values(legs, ["Tail_Number", "FlightDate"], LEG_KEY, ["DestAirportID"], hot_rows=hot_rows)
    prev_dest = F.col("prev_DestAirportID")
    flagged = legs.withColumn("_break", prev_dest.isNotNull() & (F.col("OriginAirportID") != prev_dest))
    return (
        flagged.groupBy("Tail_Number", "FlightDate")
        .agg(F.count(F.lit(1)).alias("n_legs"), F.count_if("_break").alias("n_breaks"))
        .where(F.col("n_legs") >= 2)
    )


def delay_propagation_chains(landed: DataFrame, threshold: float = 15.0, hot_rows: int | None = None) -> DataFrame:
    """Per tail and day, the longest run of consecutive legs delayed ``threshold``+ minutes.

    Repeated legs count once, keeping the largest recorded departure delay.
    Runs are found as islands: a delayed leg's run is labelled by the number
    of undelayed legs before it.
    """
    legs = (
        _flown_legs(landed)
        .groupBy("Tail_Number", "FlightDate", *LEG_KEY)
        .agg(F.max("DepDelayMinutes").alias("_dep"))
        .withColumn("_delayed", F.coalesce(F.col("_dep") >= threshold, F.lit(False)))
    )
    islands = running_total(
        legs, ["Tail_Number", "FlightDate"], LEG_KEY,
        F.when(F.col("_delayed"), 0).otherwise(1), "_island", "sum", hot_rows=hot_rows,
    )
    runs = (
        islands.groupBy("Tail_Number", "FlightDate", "_island")
        .agg(F.count(F.lit(1)).alias("_legs"), F.count_if("_delayed").alias("_run"))
    )
    return runs.groupBy("Tail_Number", "FlightDate").agg(
        F.sum("_legs").cast("long").alias("n_legs"),
        F.sum("_run").cast("long").alias("n_delayed"),
        F.max("_run").cast("long").alias("longest_chain"),
    )


def tail_sessions(landed: DataFrame, gap_hours: float = 6.0, hot_rows: int | None = None) -> DataFrame:
    """Duty sessions per aircraft: legs split wherever the gap exceeds ``gap_hours``.

    A leg's time is FlightDate at CRSDepTime, local, without zone.  Legs
    equal in time, flight number, origin and destination count once.  A gap
    of exactly ``gap_hours`` stays in the session.  A leg starts a session
    when it is the tail's first or follows a longer gap; every leg belongs
    to the latest start at or before it.
    """
    gap_seconds = int(gap_hours * 3600)
    legs = (
        _flown_legs(landed)
        .select(
            "Tail_Number",
            scheduled_departure("FlightDate", "CRSDepTime").alias("ts"),
            # Seconds on a zone-free clock, so no daylight-saving shift enters a gap.
            (F.unix_date("FlightDate").cast("long") * 86400 + F.floor(F.col("CRSDepTime") / 100) * 3600
             + F.pmod(F.col("CRSDepTime"), F.lit(100)) * 60).alias("_secs"),
            "Flight_Number_Reporting_Airline", "OriginAirportID", "DestAirportID",
        )
        .distinct()
    )
    order = ["_secs", "Flight_Number_Reporting_Airline", "OriginAirportID", "DestAirportID"]
    legs = previous_values(legs, ["Tail_Number"], order, ["_secs"], hot_rows=hot_rows)
    gap = F.col("_secs") - F.col("prev__secs")
    legs = legs.withColumn("_start", F.when(F.col("prev__secs").isNull() | (gap > gap_seconds), F.col("_secs")))
    legs = running_total(legs, ["Tail_Number"], order, F.col("_start"), "_session", "max", hot_rows=hot_rows)
    sessions = legs.groupBy("Tail_Number", "_session").agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_legs"),
    )
    return sessions.select("Tail_Number", "session_start", "session_end", "n_legs")
