"""Ranked, year-over-year and rolling views of the airline and airport series.

Windows always run over aggregated rows (one per month and name, or per day
and name), never over flights, so their partitions stay small whatever the
share of the busiest airline or airport.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaymart.schemas import AIRLINE_NAME, ORIGIN_NAME


def airline_rank_month(named: DataFrame) -> DataFrame:
    """Dense rank of airlines within each month by mean recorded arrival delay."""
    agg = (
        named.where(F.col(AIRLINE_NAME).isNotNull())
        .groupBy("Year", "Month", AIRLINE_NAME)
        .agg(F.sum("ArrDelayMinutes").alias("_sum"), F.count("ArrDelayMinutes").alias("_n"))
        .where(F.col("_n") > 0)
        .withColumn("mean_arr_delay", F.col("_sum") / F.col("_n"))
    )
    rank = F.dense_rank().over(Window.partitionBy("Year", "Month").orderBy("mean_arr_delay"))
    return agg.select("Year", "Month", AIRLINE_NAME, "mean_arr_delay", rank.cast("int").alias("rank"))


def yoy_airline_month(named: DataFrame) -> DataFrame:
    """Monthly flights and arrival delay per airline beside the same month a year earlier."""
    cur = named.groupBy("Year", "Month", AIRLINE_NAME).agg(
        F.count(F.lit(1)).alias("n_flights"), F.sum("ArrDelayMinutes").alias("total_mins_delay_arr")
    )
    prev = cur.select(
        (F.col("Year") + 1).alias("_y"), F.col("Month").alias("_m"), F.col(AIRLINE_NAME).alias("_name"),
        F.col("n_flights").alias("prev_n_flights"), F.col("total_mins_delay_arr").alias("prev_total_arr"),
    )
    cond = (cur["Year"] == prev["_y"]) & (cur["Month"] == prev["_m"]) & cur[AIRLINE_NAME].eqNullSafe(prev["_name"])
    joined = cur.join(prev, cond, "left")
    return joined.select(
        "Year", "Month", AIRLINE_NAME, "n_flights", "total_mins_delay_arr", "prev_n_flights", "prev_total_arr",
        (F.col("n_flights") / F.col("prev_n_flights") - 1).alias("flights_change"),
    )


def rolling_7day_airline(named: DataFrame) -> DataFrame:
    """Trailing seven-calendar-day flights and arrival delay per airline, per flying day."""
    daily = named.groupBy(AIRLINE_NAME, "FlightDate").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("ArrDelayMinutes").alias("_arr")
    ).withColumn("_day", F.unix_date("FlightDate"))
    w = Window.partitionBy(AIRLINE_NAME).orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        AIRLINE_NAME, "FlightDate", F.sum("_n").over(w).cast("long").alias("flights_7d"), F.sum("_arr").over(w).alias("arr_7d")
    )


def top_delayed_origins_month(named: DataFrame, k: int = 10) -> DataFrame:
    """Per month, the ``k`` origin names with the most departure delay minutes.

    Ties break by name in code-point order; NULL names and groups without a
    recorded delay are left out.
    """
    agg = (
        named.where(F.col(ORIGIN_NAME).isNotNull())
        .groupBy("Year", "Month", ORIGIN_NAME)
        .agg(F.sum("DepDelayMinutes").alias("total_mins_delay_dep"), F.count(F.lit(1)).alias("n_flights"))
        .where(F.col("total_mins_delay_dep").isNotNull())
    )
    w = Window.partitionBy("Year", "Month").orderBy(F.col("total_mins_delay_dep").desc(), F.col(ORIGIN_NAME).asc())
    ranked = agg.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("Year", "Month", "rank", ORIGIN_NAME, "total_mins_delay_dep", "n_flights")
