"""The command line drives the same loads as the library."""

from __future__ import annotations

import csv
import os

import pyarrow.parquet as pq

from delaymart import cli
from delaymart.plans import loads


def test_land_then_rebuild_then_increment(spark, small_root, scratch):
    zips = os.path.join(scratch, "zips")
    os.makedirs(zips)
    for r in pq.read_table(f"{small_root}/ontime_archives.parquet").to_pylist():
        with open(os.path.join(zips, r["path"].rsplit("/", 1)[1]), "wb") as f:
            f.write(r["content"])
    landed = os.path.join(scratch, "landed")
    out = cli.main(["land", "--archives", zips, "--landed", landed])
    assert sorted(map(tuple, out["periods"])) == [(2021, 7), (2023, 12), (2024, 1), (2024, 2), (2024, 3)]
    wh = os.path.join(scratch, "wh")
    cli.main(["rebuild", "--landed", landed, "--lookups", small_root, "--warehouse", wh])
    before = sorted(map(tuple, loads.read_rollups(spark, wh).collect()), key=str)
    out = cli.main(["increment", "--landed", landed, "--lookups", small_root, "--warehouse", wh,
                    "--year", "2024", "--month", "2"])
    assert out["late_periods"] and all((y, m) != (2024, 2) for y, m, _ in out["late_periods"])
    after = sorted(map(tuple, loads.read_rollups(spark, wh).collect()), key=str)
    assert before == after


def test_month_range_and_csv_lookups_on_a_new_warehouse(spark, small_root, scratch):
    zips, lookups = os.path.join(scratch, "zips"), os.path.join(scratch, "lookups")
    os.makedirs(zips)
    os.makedirs(lookups)
    for r in pq.read_table(f"{small_root}/ontime_archives.parquet").to_pylist():
        with open(os.path.join(zips, r["path"].rsplit("/", 1)[1]), "wb") as f:
            f.write(r["content"])
    for table, name in (("carrier_lookup", "airlines.csv"), ("airport_lookup", "airports.csv")):
        rows = pq.read_table(f"{small_root}/{table}.parquet").to_pylist()
        with open(os.path.join(lookups, name), "w", encoding="utf-8", newline="") as f:
            csv.writer(f, quoting=csv.QUOTE_ALL).writerows([["Code", "Description"], *([r["Code"], r["Description"]] for r in rows)])
    out = cli.main(["land", "--archives", zips, "--landed", f"{scratch}/landed", "--months", "2023-12", "2024-01"])
    assert sorted(map(tuple, out["periods"])) == [(2023, 12), (2024, 1)]
    results = []
    for folder in (lookups, small_root):
        wh = os.path.join(scratch, f"wh{len(results)}")
        cli.main(["pickup", "--archives", zips, "--lookups", folder, "--warehouse", wh, "--checkpoint", f"{wh}/_ck"])
        results.append(sorted(map(tuple, loads.read_rollups(spark, wh).collect()), key=str))
    assert results[0] == results[1] != []


def test_publish_and_restore(spark, small_root, scratch):
    zips = os.path.join(scratch, "zips")
    os.makedirs(zips)
    for r in pq.read_table(f"{small_root}/ontime_archives.parquet").to_pylist()[:2]:
        with open(os.path.join(zips, r["path"].rsplit("/", 1)[1]), "wb") as f:
            f.write(r["content"])
    command = ["publish", "--archives", zips, "--lookups", small_root, "--folder", f"{scratch}/published"]
    published = cli.main(command)["versions"]
    assert published == list(range(len(published))) != []
    assert cli.main(command)["versions"] == []
    assert cli.main(["restore", "--folder", f"{scratch}/published", "--version", "0"]) == {"version": 0}
