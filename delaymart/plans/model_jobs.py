"""Model jobs: late-arrival risk scores and daily volume forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from delaymart.operators import models
from delaymart.plans.common import named_flights
from delaymart.sources import tables

TRAIN_BEFORE = dt.date(2023, 7, 1)
SCORE_FROM, SCORE_TO = dt.date(2023, 7, 1), dt.date(2023, 12, 31)


def delay_risk_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Chance of a 15+ minute late arrival from schedule features, for the second half of 2023."""
    flights = tables.read_landed(spark, root).select(
        "FlightDate", "Reporting_Airline", "OriginAirportID", "DestAirportID", "CRSDepTime", "Distance",
        "ArrDelayMinutes",
    )
    return models.delay_risk(flights, TRAIN_BEFORE, SCORE_FROM, SCORE_TO)


def daily_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's expected daily flights and delay minutes after the landed history."""
    named = named_flights(spark, root, ("airline",), ["FlightDate", "ArrDelayMinutes", "DepDelayMinutes"])
    return models.weekday_forecast(named)
