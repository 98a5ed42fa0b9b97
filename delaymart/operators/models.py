"""Models over the flight history: late-arrival risk and daily volume forecasts.

The classifier is a Spark ML pipeline (index, one-hot encode, logistic
regression) trained with distributed L-BFGS, so it scales with the number
of training rows.  The forecast is a seasonal weekday average computed with
plain aggregates over the last weeks of each airline's series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaymart.operators.shares import dealt
from delaymart.schemas import AIRLINE_NAME

LATE_MINUTES = 15.0
CATEGORICAL = ["Reporting_Airline", "OriginAirportID", "DestAirportID"]
SCHEDULE = ["dep_hour", "flight_month", "flight_dow"]


def schedule_features(flights: DataFrame) -> DataFrame:
    """Features known at schedule time; never delays, cancellations or diversions."""
    return flights.select(
        "*",
        F.floor(F.col("CRSDepTime") / 100).cast("int").alias("dep_hour"),
        F.month("FlightDate").alias("flight_month"),
        (F.weekday("FlightDate") + 1).alias("flight_dow"),
        F.log1p(F.coalesce(F.col("Distance"), F.lit(0.0))).alias("log_distance"),
    )


def late_label(flights: DataFrame, minutes: float = LATE_MINUTES) -> DataFrame:
    return flights.where(F.col("ArrDelayMinutes").isNotNull()).withColumn(
        "label", (F.col("ArrDelayMinutes") >= minutes).cast("double")
    )


def delay_risk_pipeline(reg_param: float = 0.001, max_iter: int = 60) -> Pipeline:
    # One indexer over all columns: the category counts come from one pass.
    indexer = StringIndexer(
        inputCols=CATEGORICAL + SCHEDULE,
        outputCols=[f"{c}_ix" for c in CATEGORICAL + SCHEDULE],
        handleInvalid="keep",
        stringOrderType="frequencyDesc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL + SCHEDULE],
        outputCols=[f"{c}_oh" for c in CATEGORICAL + SCHEDULE],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL + SCHEDULE] + ["log_distance"], outputCol="features"
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def delay_risk(
    flights: DataFrame,
    train_before: dt.date,
    score_from: dt.date,
    score_to: dt.date,
) -> DataFrame:
    """Train on labelled flights before ``train_before``; score ``score_from``..``score_to``.

    Returns one row per labelled scored flight, repeats included, with
    ``p_late``, the modelled chance of arriving 15 or more minutes late.
    """
    train = flights.where(F.col("ArrDelayMinutes").isNotNull() & (F.col("FlightDate") < F.lit(train_before)))
    score = flights.where(F.col("FlightDate").between(F.lit(score_from), F.lit(score_to)))
    *features, regression = delay_risk_pipeline().getStages()
    encoded = Pipeline(stages=features).fit(late_label(schedule_features(train)))
    # Every iteration reads all encoded rows, which take far more room than the stored ones: each task gets a bounded share.
    model = regression.fit(encoded.transform(late_label(schedule_features(dealt(train, *train.columns)))))
    scored = model.transform(encoded.transform(late_label(schedule_features(score))))
    return scored.select(
        "FlightDate", "Reporting_Airline", "OriginAirportID", "DestAirportID", "CRSDepTime", "ArrDelayMinutes",
        vector_to_array("probability")[1].alias("p_late"),
    )


def weekday_forecast(named: DataFrame, weeks: int = 8, horizon_months: int = 3) -> DataFrame:
    """Daily flights and delay minutes per airline for the months after the history.

    Each forecast day gets, per airline, the mean of the same weekday over
    the last ``weeks`` weeks of history (days without flights count as zero).
    The horizon covers the ``horizon_months`` calendar months after the last
    month with flights.
    """
    spark = named.sparkSession
    daily = named.groupBy(AIRLINE_NAME, "FlightDate").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("ArrDelayMinutes"), F.lit(0.0)).alias("_arr"),
        F.coalesce(F.sum("DepDelayMinutes"), F.lit(0.0)).alias("_dep"),
    )
    last = daily.agg(F.max("FlightDate")).first()[0]
    if last is None:
        return spark.createDataFrame(
            [], f"{AIRLINE_NAME} string, FlightDate date, n_flights_forecast double, "
                "arr_delay_forecast double, dep_delay_forecast double",
        )
    window_start = last - dt.timedelta(days=7 * weeks - 1)
    recent = daily.where(F.col("FlightDate") >= F.lit(window_start))
    profile = recent.groupBy(AIRLINE_NAME, (F.weekday("FlightDate")).alias("_dow")).agg(
        (F.sum("_n") / weeks).alias("n_flights_forecast"),
        (F.sum("_arr") / weeks).alias("arr_delay_forecast"),
        (F.sum("_dep") / weeks).alias("dep_delay_forecast"),
    )
    first_day = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    end = first_day
    for _ in range(horizon_months):
        end = (end + dt.timedelta(days=32)).replace(day=1)
    days = (end - first_day).days
    future = spark.range(days).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("FlightDate")
    ).withColumn("_dow", F.weekday("FlightDate"))
    return profile.join(F.broadcast(future), "_dow").select(
        AIRLINE_NAME, "FlightDate", "n_flights_forecast", "arr_delay_forecast", "dep_delay_forecast"
    )
