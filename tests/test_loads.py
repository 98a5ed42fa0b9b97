"""Loads that must refuse, survive NULL months, or read little: each with a made-up disturbance of the small tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from delaymart.operators.enrich import DuplicateCodeError
from delaymart.plans import ingest_jobs, landing, loads, rollup_jobs
from delaymart.sources import tables
from delaymart.streaming import jobs

NAMES = ["ontime_landed", "ontime_archives", "carrier_lookup", "airport_lookup"]


@pytest.fixture()
def as_folders(spark, small_root, scratch):
    """The small tables as folders of several Parquet files, the archives listed twice."""
    root = os.path.join(scratch, "folders")
    for name in NAMES:
        df = tables.read_table(spark, small_root, name)
        df = df.union(df) if name == "ontime_archives" else df
        df.repartition(3).write.parquet(tables.table_path(root, name))
    return root


def _rows(df):
    return sorted(map(str, df.collect()))


def test_streaming_jobs_read_folders_and_land_archives_once(spark, small_root, as_folders, scratch):
    for job in (jobs.stream_daily_by_airline_late_cut, jobs.new_month_pickup, jobs.stream_archive_landing):
        assert _rows(job(spark, as_folders)) == _rows(job(spark, small_root)), job.__name__
    # A second run on the same warehouse, with its own checkpoint, finds nothing new.
    warehouse = os.path.join(scratch, "again")
    once = _rows(jobs.stream_archive_landing(spark, small_root, warehouse))
    archives = tables.read_archives(spark, as_folders)
    jobs.land_batch(archives, f"{warehouse}/ontime_landed")
    assert _rows(landing.read_history(spark, f"{warehouse}/ontime_landed")) == once


def test_batch_landing_after_a_stream(spark, small_root, scratch):
    warehouse = os.path.join(scratch, "wh")
    streamed = _rows(jobs.stream_archive_landing(spark, small_root, warehouse))
    landing.land_archives(tables.read_archives(spark, small_root), f"{warehouse}/ontime_landed")
    assert _rows(landing.read_history(spark, f"{warehouse}/ontime_landed")) == streamed


@pytest.mark.parametrize("lookup", ["carrier_lookup", "airport_lookup"])
def test_a_repeated_code_stops_every_load_before_it_writes(spark, small_root, as_folders, scratch, lookup):
    repeated = tables.read_table(spark, small_root, lookup).limit(1)
    repeated.write.mode("append").parquet(tables.table_path(as_folders, lookup))
    found = rollup_jobs.lookup_duplicate_codes(spark, as_folders).collect()
    assert [r[1] for r in found] == [str(repeated.first()["Code"])]
    writing = [ingest_jobs.ingest_and_rebuild, jobs.new_month_pickup, rollup_jobs.full_rebuild, rollup_jobs.monthly_increment]
    if lookup == "carrier_lookup":
        writing.append(ingest_jobs.replace_month_partition)
    for job in writing:
        warehouse = os.path.join(scratch, job.__name__)
        with pytest.raises(DuplicateCodeError):
            job(spark, as_folders, warehouse=warehouse)
        assert not os.path.exists(warehouse), job.__name__


def test_flights_without_a_month_are_rolled_up(spark, small_root, scratch):
    landed = tables.read_landed(spark, small_root)
    odd = landed.limit(5).withColumn("Month", F.lit(None).cast("int"))
    history = landed.unionByName(odd)
    carriers, airports = tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root)
    whole, path = os.path.join(scratch, "whole"), os.path.join(scratch, "ontime_landed")
    loads.rebuild(tables.scan_history(history), carriers, airports, whole)
    want = _rows(loads.read_rollups(spark, whole))
    assert loads.read_rollups(spark, whole).where("Month is null and rollup = 'dest'").agg(F.sum("n_flights")).first()[0] == 5
    landing.store_history(history, path)
    months = [tuple(r) for r in odd.select("Year", "Month").distinct().collect()]
    loads.reload_months(landing.read_months(spark, path, months), carriers, airports, whole, months)
    assert _rows(loads.read_rollups(spark, whole)) == want


def test_an_inconsistent_month_stops_the_load(spark, small_root):
    flights = tables.scan_history(tables.read_landed(spark, small_root))
    unified = loads.rollup_fact(flights, tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root))
    loads.check_rollups(unified, flights)
    one_short = unified.where("NOT (rollup = 'dest' AND Year = 2022 AND Month = 5)")
    with pytest.raises(loads.InconsistentRollupError):
        loads.check_rollups(one_short)
    with pytest.raises(loads.InconsistentRollupError):
        loads.check_rollups(unified, flights.union(flights.limit(1)))


def test_a_month_is_read_from_its_own_load_periods(spark, small_root, scratch):
    path = os.path.join(scratch, "ontime_landed")
    landing.store_history(tables.read_landed(spark, small_root), path)
    month = landing.read_months(spark, path, [(2022, 5)])
    filters = month._jdf.queryExecution().executedPlan().toString().split("PartitionFilters: [")[1]
    assert "load_year" in filters[:200] and "load_month" in filters[:400]
    periods = month.select("load_year", "load_month").distinct().count()
    assert 0 < periods <= 3
    assert month.count() == tables.read_landed(spark, small_root).where("Year = 2022 AND Month = 5").count()


def test_archives_in_one_partition_are_extracted_by_several_tasks(spark, small_root):
    from delaymart.sources import archives as arch

    rows = arch.extract_rows(tables.read_archives(spark, small_root).coalesce(1))
    assert rows.select(F.spark_partition_id()).distinct().count() > 1
