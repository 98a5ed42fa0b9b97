"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import re

from delaymart.plans import landing, loads, rollup_jobs
from delaymart.sources import tables


def _plan(df) -> str:
    # Run the DataFrame's own execution so the adaptive plan is final, and
    # print scan metadata (filters, schema) untruncated.
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        df.collect()
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return text.split("== Initial Plan ==")[0]


def test_name_joins_are_broadcast_and_reused(spark, small_root):
    plan = _plan(rollup_jobs.enriched_flights(spark, small_root))
    assert plan.count("BroadcastHashJoin") == 3
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    assert "ReusedExchange" in plan


def test_rollup_path_runs_no_python(spark, small_root):
    for job in (rollup_jobs.daily_by_airline, rollup_jobs.daily_by_origin, rollup_jobs.enriched_flights):
        plan = _plan(job(spark, small_root))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_one_pass_over_the_flights_for_all_three_rollups(spark, small_root):
    flights = tables.scan_history(tables.read_landed(spark, small_root))
    unified = loads.rollup_fact(flights, tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root))
    plan = _plan(unified)
    assert len(re.findall(r"FileScan parquet [^\n]*ontime_landed", plan)) == 1
    assert plan.count("HashAggregate") == 2
    assert "Exchange hashpartitioning(rollup" in plan


def test_scan_reads_only_needed_columns(spark, small_root):
    plan = _plan(rollup_jobs.daily_by_airline(spark, small_root))
    scan = re.search(r"FileScan parquet \[([^\]]*)\][^\n]*ontime_landed", plan).group(1)
    assert {c.split("#")[0] for c in scan.split(",")} == {
        "Year", "Quarter", "Month", "FlightDate", "Reporting_Airline", "ArrDelayMinutes", "DepDelayMinutes",
    }


def test_month_scan_prunes_partitions(spark, small_root, scratch):
    path = f"{scratch}/landed"
    landing.store_history(tables.read_landed(spark, small_root), path)
    month = tables.scan_load_period(landing.read_history(spark, path), 2022, 3)
    plan = _plan(month)
    assert re.search(r"PartitionFilters: \[[^\]]*load_year[^\]]*2022", plan)
    assert re.search(r"PartitionFilters: \[[^\]]*load_month[^\]]*3", plan)
    assert month.count() == tables.scan_load_period(tables.read_landed(spark, small_root), 2022, 3).count()
