"""Ordered scans: the hot-group path (range partitions and stitching) equals a plain window."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compare import assert_same_rows
from delaymart.operators import sequences
from delaymart.plans import report_jobs


@pytest.fixture()
def tiny_ranges(monkeypatch):
    # Every group counts as hot and ranges hold a handful of rows, so groups
    # are cut across many partitions.
    monkeypatch.setattr(sequences, "HOT_GROUP_ROWS", 3)
    monkeypatch.setattr(sequences, "ROWS_PER_RANGE", 7)


def _made_up(spark):
    # Made-up rows: one large group, a few small ones, a NULL group key and NULL values.
    rows = [("big", i, (i * 37) % 11 if i % 5 else None) for i in range(200)]
    rows += [("small", i, i) for i in range(3)] + [(None, i, 1) for i in range(9)] + [("one", 0, 4)]
    return spark.createDataFrame(rows, "g string, k int, v int")


def test_previous_values_hot_path(spark, tiny_ranges):
    df = _made_up(spark)
    got = sequences.previous_values(df, ["g"], ["k"], ["v", "k"]).collect()
    w = Window.partitionBy("g").orderBy("k")
    want = df.select("*", F.lag("v").over(w).alias("prev_v"), F.lag("k").over(w).alias("prev_k")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


@pytest.mark.parametrize("how", ["sum", "max"])
def test_running_total_hot_path(spark, tiny_ranges, how):
    df = _made_up(spark)
    got = sequences.running_total(df, ["g"], ["k"], F.col("v"), "run", how).collect()
    w = Window.partitionBy("g").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    agg = F.sum if how == "sum" else F.max
    want = df.withColumn("run", agg("v").over(w)).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str)


@pytest.fixture()
def small_ranges(monkeypatch):
    # Every tail (or tail-day) with more than three legs counts as hot; ranges
    # of 2,000 rows cut the hot rows over a couple of dozen partitions.
    monkeypatch.setattr(sequences, "HOT_GROUP_ROWS", 3)
    monkeypatch.setattr(sequences, "ROWS_PER_RANGE", 2000)


@pytest.mark.parametrize("name", ["tail_rotation_breaks", "delay_propagation_chains", "tail_sessions"])
def test_tail_reports_on_the_hot_path(spark, odd_root, small_ranges, name):
    job = getattr(report_jobs, name)
    assert_same_rows(job(spark, odd_root), odd_root, getattr(report_jobs, name.upper() + "_SQL"))
