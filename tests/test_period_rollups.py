"""Rollups kept by monthly file, and versions published from them."""

from collections import defaultdict

import pytest

from delaymart.operators.enrich import DuplicateCodeError
from delaymart.plans import landing, loads, period_rollups, publications
from delaymart.plans.ingest_jobs import ingest_and_rebuild
from delaymart.sources import tables


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def lookups(spark, root):
    return tables.read_carriers(spark, root), tables.read_airports(spark, root)


def plain(flights):
    out = defaultdict(lambda: [0, 0, 0, None, None])
    for r in flights:
        for kind, column in period_rollups.CODES.items():
            code = None if r[column] is None else str(r[column])
            group = out[r.load_year, r.load_month, kind, r.FlightDate, r.Year, r.Month, r.Quarter, code]
            group[0] += 1
            for i, minutes in enumerate((r.ArrDelayMinutes, r.DepDelayMinutes)):
                if minutes is not None:
                    group[1 + i] += 1
                    group[3 + i] = (group[3 + i] or 0.0) + minutes
    return sorted(((*k, *(round(v, 6) if isinstance(v, float) else v for v in g)) for k, g in out.items()), key=str)


@pytest.mark.parametrize("name", ["small_root", "odd_root"])
def test_rows_add_up_to_a_full_rebuild(spark, scratch, name, request):
    root = request.getfixturevalue(name)
    carriers, airports = (df.dropDuplicates(["Code"]) for df in lookups(spark, root))
    archives, path = tables.read_archives(spark, root), f"{scratch}/period_rollups"
    period_rollups.store(tables.read_landed(spark, root), path)
    for _ in range(2):  # the second landing changes nothing
        period_rollups.land(archives, path, carriers, airports, scratch)
        flights = landing.merged_history(tables.read_landed(spark, root), archives)
        assert rounded(period_rollups.read(spark, path)) == plain(flights.collect())
    loads.rebuild(flights, carriers, airports, f"{scratch}/full")
    assert rounded(loads.read_rollups(spark, scratch)) == rounded(loads.read_rollups(spark, f"{scratch}/full"))


def test_lookup_refresh_reads_no_flights(spark, small_root, scratch):
    carriers, airports = lookups(spark, small_root)
    period_rollups.store(tables.read_landed(spark, small_root), f"{scratch}/kept")
    renamed = carriers.selectExpr("Code", "concat('New ', Description) AS Description")
    period_rollups.write_rollups(spark, f"{scratch}/kept", renamed, airports, scratch)
    loads.rebuild(tables.read_landed(spark, small_root), renamed, airports, f"{scratch}/full")
    assert rounded(loads.read_rollups(spark, scratch)) == rounded(loads.read_rollups(spark, f"{scratch}/full"))
    with pytest.raises(DuplicateCodeError):
        period_rollups.write_rollups(spark, f"{scratch}/kept", carriers.union(carriers), airports, f"{scratch}/none")


def test_versions(spark, small_root, scratch, monkeypatch):
    found = publications.publish_rollup_versions(spark, small_root, scratch)
    archives, given, folder = tables.read_archives(spark, small_root), lookups(spark, small_root), f"{scratch}/published"
    periods = landing.archive_periods(archives)
    rows = {(r.version, r.rollup): r for r in found.collect()}
    assert {v: (r.load_year, r.load_month) for (v, _), r in rows.items()} == dict(enumerate([(None, None), *periods]))
    assert len(rows) == 3 * (len(periods) + 1)
    loads.rebuild(tables.read_landed(spark, small_root), *given, f"{scratch}/first")
    first, last = loads.read_rollups(spark, f"{scratch}/first"), ingest_and_rebuild(spark, small_root, f"{scratch}/last")
    assert rounded(publications.read_version(spark, folder, 0)) == rounded(first)
    assert rounded(publications.read_version(spark, folder)) == rounded(last)
    assert publications.publish_archives(archives, *given, folder) == []

    publications.restore_version(spark, folder, 0)
    assert publications.register_views(spark, folder) == 0
    assert spark.table("timeseries_agg_airlane").count() == rows[0, "airline"].n_rows
    with pytest.raises(ValueError):
        publications.restore_version(spark, folder, 99)

    # A load that stops before the log knows its version leaves readers where they are.
    newer = archives.limit(1).withColumn("length", archives["length"] + 1)
    add_line = publications._add_line
    monkeypatch.setattr(publications, "_add_line", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        publications.publish_archives(newer, *given, folder)
    assert rounded(publications.read_version(spark, folder)) == rounded(first)
    assert publications.version_summary(spark, folder).count() == len(rows)
    monkeypatch.setattr(publications, "_add_line", add_line)
    assert publications.publish_archives(newer, *given, folder) == [len(periods) + 1]


def test_repeated_code_publishes_nothing(spark, small_root, scratch):
    carriers, airports = lookups(spark, small_root)
    with pytest.raises(DuplicateCodeError):
        publications.publish_history(tables.read_landed(spark, small_root), carriers.union(carriers), airports, scratch)
    assert publications.read_log(spark, scratch) == []
