"""Daily delay rollups.

Each rollup groups flights by the stored calendar columns and one name and
counts flights and sums both delays.  Sums skip NULL delays and stay NULL
for an all-NULL group; counts include repeated rows and rows without delays.
Unmatched codes give NULL names, which form one group per day.

Aggregation is a partial (map-side) plus final hash aggregate, so a hot
airline or hub contributes one partial row per task, whatever its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaymart.schemas import (
    AIRLINE_NAME,
    CALENDAR_KEYS,
    DEST_NAME,
    MEASURES,
    ORIGIN_NAME,
    ROLLUP_TABLES,
    UNIFIED_ROLLUP_COLUMNS,
)

ROLE_NAME_COLUMNS = {"airline": AIRLINE_NAME, "origin": ORIGIN_NAME, "dest": DEST_NAME}


def delay_measures() -> list:
    return [
        F.count(F.lit(1)).alias("n_flights"),
        F.sum("ArrDelayMinutes").alias("total_mins_delay_arr"),
        F.sum("DepDelayMinutes").alias("total_mins_delay_dep"),
    ]


def daily_rollup(fact: DataFrame, name_column: str) -> DataFrame:
    """One daily time series: flights and delay minutes per day and name."""
    return (
        fact.groupBy(*CALENDAR_KEYS, name_column)
        .agg(*delay_measures())
        .select(*CALENDAR_KEYS, name_column, *MEASURES)
    )


def daily_rollups(fact: DataFrame, kinds: tuple[str, ...] = ("airline", "origin", "dest")) -> DataFrame:
    """All requested daily rollups in one pass over the fact.

    Every fact row is fanned out once per rollup kind as ``(rollup, name)``
    inside the scan's code-generated stage, then a single aggregate groups by
    ``rollup`` and the keys.  The flights are read and shuffled once instead
    of once per rollup.  ``rollup`` tells the kinds apart, so a real NULL
    name is never confused with another rollup's rows.
    """
    pairs = F.array(*[
        F.struct(F.lit(kind).alias("rollup"), F.col(ROLE_NAME_COLUMNS[kind]).alias("name"))
        for kind in kinds
    ])
    fanned = fact.select(
        *CALENDAR_KEYS, "ArrDelayMinutes", "DepDelayMinutes", F.inline(pairs)
    )
    return (
        fanned.groupBy("rollup", *CALENDAR_KEYS, "name")
        .agg(*delay_measures())
        .select(*UNIFIED_ROLLUP_COLUMNS)
    )


def split_rollup(unified: DataFrame, kind: str) -> DataFrame:
    """One rollup kind out of :func:`daily_rollups`, under its stored column name."""
    name_column = ROLLUP_TABLES[kind][1]
    return unified.where(F.col("rollup") == F.lit(kind)).select(
        *CALENDAR_KEYS, F.col("name").alias(name_column), *MEASURES
    )


def preview(rollup: DataFrame, name_column: str, n: int = 20) -> DataFrame:
    """Repeatable preview: the first ``n`` rows in key order, ranked 1..n.

    Keys ascend with NULLs last; names compare by code point.  Spark plans
    ``orderBy(...).limit(n)`` as a top-k per task and one small merge.
    """
    keys = [F.col(c).asc_nulls_last() for c in CALENDAR_KEYS + [name_column]]
    top = rollup.orderBy(*keys).limit(n)
    # The numbering window sees at most ``n`` rows, after the top-k.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(*keys)).cast("int")
    )
    return ranked.select("rank", *CALENDAR_KEYS, name_column, *MEASURES)


def monthly_from_daily(unified: DataFrame) -> DataFrame:
    """Roll ``rollup``-tagged daily rows up to months.

    Counts and sums add up exactly; a month whose daily totals are all NULL
    stays NULL.  ``n_days`` is the number of days with flights.
    """
    return unified.groupBy("rollup", "Year", "Month", "name").agg(
        F.sum("n_flights").cast("long").alias("n_flights"),
        F.sum("total_mins_delay_arr").alias("total_mins_delay_arr"),
        F.sum("total_mins_delay_dep").alias("total_mins_delay_dep"),
        F.count_distinct("FlightDate").alias("n_days"),
    )
