"""However large a table gets, a task's share of it stays bounded."""

import datetime as dt

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from delaymart.operators import models, reports, shares
from delaymart.schemas import LANDED_COLUMNS


@pytest.fixture()
def small_shares(monkeypatch):
    monkeypatch.setattr(shares, "ROWS_IN_A_TASK", 50)


def test_repeated_rows_are_counted_in_shares(spark, small_shares):
    # Made-up rows: 1,000 different ones, 100 of them twice; doubles of 0.0 and -0.0 are equal.
    ids = spark.range(1000).union(spark.range(100)).withColumn("zero", F.when(F.rand(1) < 0.5, 0.0).otherwise(-0.0))
    own = {"load_year": F.when(F.col("id") < 0, 0).otherwise(2023), "load_month": F.when(F.col("id") < 0, 0).otherwise(4), "Distance": F.col("zero"), "Tail_Number": F.when(F.col("id") < 0, "none")}
    found = reports.duplicate_rows(ids.select(*(own.get(c, F.col("id")).alias(c) for c in LANDED_COLUMNS)))
    spark.conf.set("spark.sql.debug.maxToStringFields", 100)
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert ", 22), REPARTITION_BY_NUM" in plan
    assert plan.count("Exchange hashpartitioning") == 2
    assert [tuple(r) for r in found.collect()] == [(2023, 4, 1100, 1000, 100)]


def test_regression_trains_on_shares(spark, small_shares, monkeypatch):
    seen, fit = [], LogisticRegression._fit
    monkeypatch.setattr(LogisticRegression, "_fit", lambda self, df: seen.append(df.rdd.getNumPartitions()) or fit(self, df))
    flights = spark.range(1000).coalesce(1).select(
        F.expr("date_add(date'2023-01-01', cast(id % 300 as int))").alias("FlightDate"), F.concat(F.lit("A"), F.col("id") % 3).alias("Reporting_Airline"),
        (F.col("id") % 7).cast("int").alias("OriginAirportID"), (F.col("id") % 5).cast("int").alias("DestAirportID"),
        (F.col("id") % 24 * 100).cast("int").alias("CRSDepTime"), F.lit(300.0).alias("Distance"), (F.col("id") % 40).cast("double").alias("ArrDelayMinutes"),
    )
    scored = models.delay_risk(flights, dt.date(2023, 7, 1), dt.date(2023, 7, 1), dt.date(2023, 12, 31))
    train = flights.where("FlightDate < date'2023-07-01'").count()
    assert seen == [-(-train // 50)]
    assert scored.count() == 1000 - train
