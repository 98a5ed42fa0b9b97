"""Streaming jobs, run in two parts with a restart from the checkpoint in between.

Landed rows and archive files are copied from the small tables into fresh
folders, in a few files each, so the stream sees several arrivals.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from archive_bruteforce import typed_rows
from compare import _norm, assert_same_rows
from delaymart.operators.enrich import prepare_lookup
from delaymart.plans import ingest_jobs, loads
from delaymart.sources import tables
from delaymart.streaming import jobs, sources


def _multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def _split_landed(root: str, folder: str, parts: int) -> list[str]:
    table = pq.read_table(f"{root}/ontime_landed.parquet")
    periods = sorted(set(zip(table.column("load_year").to_pylist(), table.column("load_month").to_pylist())))
    chunks = [periods[i::parts] for i in range(parts)]
    paths = []
    years, months = table.column("load_year").to_pylist(), table.column("load_month").to_pylist()
    for i, chunk in enumerate(chunks):
        keep = set(chunk)
        mask = [(y, m) in keep for y, m in zip(years, months)]
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.filter(mask), path)
        paths.append(path)
    return paths


def test_late_cut_rollup_survives_a_restart(spark, small_root, scratch):
    staged = os.path.join(scratch, "staged")
    landing = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing)
    files = _split_landed(small_root, staged, 4)
    carriers = prepare_lookup(tables.read_carriers(spark, small_root), "carrier")
    out = os.path.join(scratch, "out")
    for batch in (files[:2], files[2:]):
        for f in batch:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        stream = sources.landed_stream(spark, landing, files_per_trigger=1)
        jobs.late_cut_daily_airline(stream, carriers, f"{out}/timeseries_agg_airlane", f"{out}/dropped", f"{out}/_ck")
    result = loads.read_rollup_table(spark, out, "airline")
    assert_same_rows(result, small_root, jobs.STREAM_DAILY_BY_AIRLINE_LATE_CUT_SQL)
    dropped = spark.read.parquet(f"{out}/dropped").agg(F.sum("n_dropped")).first()[0] or 0
    landed = spark.read.parquet(f"{small_root}/ontime_landed.parquet").count()
    kept = result.agg(F.sum("n_flights")).first()[0]
    assert kept + dropped == landed


def _write_archives(root: str, folder: str) -> list[str]:
    rows = pq.read_table(f"{root}/ontime_archives.parquet").to_pylist()
    rows.sort(key=lambda r: r["modificationTime"])
    paths = []
    for r in rows:
        path = os.path.join(folder, r["path"].rsplit("/", 1)[1])
        with open(path, "wb") as f:
            f.write(r["content"])
        stamp = r["modificationTime"].timestamp()
        os.utime(path, (stamp, stamp))
        paths.append(path)
    return paths


def test_archive_landing_is_exactly_once_across_restarts(spark, small_root, scratch):
    staged = os.path.join(scratch, "zips")
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing_dir)
    zips = _write_archives(small_root, staged)
    out = os.path.join(scratch, "landed")
    for batch in (zips[:2], zips[2:]):
        for z in batch:
            os.link(z, os.path.join(landing_dir, os.path.basename(z)))
        jobs.land_archive_stream(sources.archive_file_stream(spark, landing_dir), out, f"{scratch}/_ck")
    # A third run with nothing new must not add rows.
    jobs.land_archive_stream(sources.archive_file_stream(spark, landing_dir), out, f"{scratch}/_ck")
    from delaymart.plans.landing import read_history

    got = read_history(spark, out).drop("landed_at").collect()
    want = [r[:-1] for r in typed_rows(small_root)]
    assert _multiset(got) == _multiset(want)


def test_new_month_pickup_matches_a_batch_rebuild(spark, small_root, scratch):
    from delaymart.plans import landing

    staged = os.path.join(scratch, "zips")
    landing_dir = os.path.join(scratch, "landing")
    os.makedirs(staged)
    os.makedirs(landing_dir)
    zips = _write_archives(small_root, staged)
    warehouse = os.path.join(scratch, "wh")
    landing.store_history(tables.read_landed(spark, small_root), f"{warehouse}/ontime_landed")
    carriers, airports = tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root)
    loads.rebuild(tables.scan_history(landing.read_history(spark, f"{warehouse}/ontime_landed")), carriers, airports, warehouse)
    for batch in (zips[:3], zips[3:]):
        for z in batch:
            os.link(z, os.path.join(landing_dir, os.path.basename(z)))
        stream = sources.archive_file_stream(spark, landing_dir, files_per_trigger=2)
        jobs.pick_up_new_months(stream, carriers, airports, warehouse, f"{scratch}/_ck")
    # The stored tables must equal a batch landing plus full rebuild, every month.
    got = loads.read_rollups(spark, warehouse).collect()
    want = ingest_jobs.ingest_and_rebuild(spark, small_root).collect()
    assert _multiset(got) == _multiset(want)


def test_late_cut_boundary_is_exact(spark, small_root, scratch):
    import datetime as dt

    from delaymart.schemas import LANDED_SCHEMA

    # Made-up flights on one day: landed at the cut-off instant (kept) and one
    # second after it (dropped), plus one landed early.
    day = dt.date(2023, 3, 1)
    cutoff = dt.datetime(2023, 4, 11, 0, 0, 0, tzinfo=dt.timezone.utc)
    base = [2023, 1, 3, 1, 3, day, "AA", "N1", 1, 10001, "AAA", "A, AA", 10002, "BBB", "B, BB", 900,
            1.0, 1.0, 2.0, 2.0, 0.0, 0.0, 100.0, 2023, 3]
    rows = [
        tuple(base + [cutoff]),
        tuple(base + [cutoff + dt.timedelta(seconds=1)]),
        tuple(base + [dt.datetime(2023, 3, 5, tzinfo=dt.timezone.utc)]),
    ]
    folder = os.path.join(scratch, "landing")
    spark.createDataFrame(rows, LANDED_SCHEMA).coalesce(1).write.parquet(folder)
    carriers = prepare_lookup(tables.read_carriers(spark, small_root), "carrier")
    out = os.path.join(scratch, "out")
    jobs.late_cut_daily_airline(
        sources.landed_stream(spark, folder), carriers, f"{out}/timeseries_agg_airlane", f"{out}/dropped", f"{out}/_ck"
    )
    result = loads.read_rollup_table(spark, out, "airline").collect()
    assert [r["n_flights"] for r in result] == [2]
    assert spark.read.parquet(f"{out}/dropped").agg(F.sum("n_dropped")).first()[0] == 1


def test_landing_stream_feeds_the_late_cut_stream(spark, small_root, scratch):
    # The landed table written by the archive stream is itself a stream source.
    landing_dir = os.path.join(scratch, "zips")
    os.makedirs(landing_dir)
    _write_archives(small_root, landing_dir)
    landed = os.path.join(scratch, "landed")
    jobs.land_archive_stream(sources.archive_file_stream(spark, landing_dir), landed, f"{scratch}/_ck1")
    carriers = prepare_lookup(tables.read_carriers(spark, small_root), "carrier")
    out = os.path.join(scratch, "out")
    jobs.late_cut_daily_airline(
        sources.landed_stream(spark, landed), carriers, f"{out}/timeseries_agg_airlane", f"{out}/dropped", f"{out}/_ck2"
    )
    kept = loads.read_rollup_table(spark, out, "airline").agg(F.sum("n_flights")).first()[0]
    dropped = spark.read.parquet(f"{out}/dropped").agg(F.sum("n_dropped")).first()[0] or 0
    assert kept + dropped == len(typed_rows(small_root))


def test_pickup_batch_replayed_after_a_failure(spark, small_root, scratch, monkeypatch):
    from delaymart.plans import landing

    archives = tables.read_archives(spark, small_root)
    carriers, airports = tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root)

    # A made-up late row: flight month 2023-09 in the 2023-12 file.  The
    # re-delivery of 2023-12 does not carry it, so landing removes it and
    # September's rollups must be refreshed, also after a failed attempt.
    landed = tables.read_landed(spark, small_root)
    late = landed.where("load_year = 2023 AND load_month = 12").limit(1).selectExpr(
        *[c if c not in ("Month", "FlightDate", "Quarter") else
          {"Month": "9 AS Month", "FlightDate": "DATE'2023-09-30' AS FlightDate", "Quarter": "3 AS Quarter"}[c]
          for c in landed.columns]
    )
    history = landed.unionByName(late)

    def fresh(name):
        wh = os.path.join(scratch, name)
        landing.store_history(history, f"{wh}/ontime_landed")
        loads.rebuild(tables.scan_history(landing.read_history(spark, f"{wh}/ontime_landed")), carriers, airports, wh)
        return wh

    clean = fresh("clean")
    jobs.pickup_batch(archives, carriers, airports, clean)

    crashed = fresh("crashed")
    real_reload = loads.reload_months

    def fail(*args, **kwargs):
        raise RuntimeError("executor lost")

    monkeypatch.setattr(loads, "reload_months", fail)
    try:
        jobs.pickup_batch(archives, carriers, airports, crashed)
    except RuntimeError:
        pass
    monkeypatch.setattr(loads, "reload_months", real_reload)
    jobs.pickup_batch(archives, carriers, airports, crashed)

    assert _multiset(loads.read_rollups(spark, crashed).collect()) == _multiset(loads.read_rollups(spark, clean).collect())
    september = loads.read_rollups(spark, clean).where("Year = 2023 AND Month = 9 AND rollup = 'airline'")
    expected = spark.read.parquet(f"{small_root}/ontime_landed.parquet").where("Year = 2023 AND Month = 9").count()
    assert september.agg(F.sum("n_flights")).first()[0] == expected


@pytest.mark.parametrize("noted", [[], [(2023, 12)]])
def test_pickup_on_a_table_without_noted_months(spark, small_root, scratch, noted):
    """A landed table whose flight months were never noted, or only for some load periods."""
    from delaymart.plans import landing, sinks
    from delaymart.schemas import LOAD_PERIOD

    archives = tables.read_archives(spark, small_root)
    carriers, airports = tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root)
    path = f"{scratch}/ontime_landed"
    sinks.overwrite_table(tables.read_landed(spark, small_root), path, partition_by=LOAD_PERIOD)
    landing._note_months(spark, path, noted)
    loads.rebuild(tables.scan_history(landing.read_history(spark, path)), carriers, airports, scratch)
    jobs.pickup_batch(archives, carriers, airports, scratch)
    got = _multiset(loads.read_rollups(spark, scratch).collect())
    whole = f"{scratch}/whole"
    loads.rebuild(tables.scan_history(landing.read_history(spark, path)), carriers, airports, whole)
    assert got == _multiset(loads.read_rollups(spark, whole).collect())


def test_a_new_checkpoint_lands_no_archive_twice(spark, small_root, scratch, monkeypatch):
    archives = tables.read_archives(spark, small_root).orderBy("path").collect()
    schema = tables.read_archives(spark, small_root).schema
    folder, path, opened = f"{scratch}/arrived", f"{scratch}/ontime_landed", []
    extract = jobs.arch.extract_rows
    monkeypatch.setattr(jobs.arch, "extract_rows", lambda df: opened.extend(r.path for r in df.select("path").collect()) or extract(df))
    for n, arrived in enumerate((archives[1:3], archives[:1])):
        spark.createDataFrame(arrived, schema).write.mode("append").parquet(folder)
        stream = spark.readStream.schema(schema).parquet(folder)
        jobs.land_archive_stream(stream, path, f"{scratch}/checkpoint-{n}")
    want = ingest_jobs.arch.type_rows(extract(spark.createDataFrame(archives[:3], schema)))
    assert _multiset(jobs.landing.read_history(spark, path).collect()) == _multiset(want.collect())
    assert sorted(opened) == sorted(a.path for a in archives[:3])
