"""The warehouse built from delivered files alone."""

import os

import pytest
from pyspark.sql import functions as F

from delaymart import cli
from delaymart.operators.enrich import DuplicateCodeError
from delaymart.plans import backfill, loads
from delaymart.sources import archives as arch
from delaymart.sources import lookup_files, raw_files, tables


def rounded(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def write_files(listing, folder):
    for r in listing.collect():
        path = os.path.join(folder, *r.path.split("/")[-2:])
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(r.content)
        os.utime(path, (r.modificationTime.timestamp(),) * 2)


def test_backfill_from_files(spark, small_root, scratch, monkeypatch):
    archives = tables.read_archives(spark, small_root)
    monkeypatch.setattr(raw_files, "BLOCK_BYTES", 4000)  # many blocks per file
    found = backfill.historical_backfill(spark, small_root, scratch)
    # The kept files hold the archives' rows, whatever their column order.
    flights = arch.type_rows(arch.extract_rows(archives))
    kept = raw_files.read_raw_flights(spark, f"{scratch}/raw")
    assert rounded(kept.drop("landed_at")) == rounded(flights.drop("landed_at"))
    # The same rollups, from the newest lookups and the archives' rows directly.
    lines = lookup_files.lookup_lines(lookup_files.newest_lookups(lookup_files.read_lookup_listing(spark, small_root)))
    carriers, airports = (lines.where(F.col("lookup") == k).select(F.col("code").alias("Code"), F.col("description").alias("Description")) for k in ("carrier", "airport"))
    want = loads.rollup_fact(flights, carriers, airports.withColumn("Code", F.col("Code").cast("int")))
    assert rounded(found) == rounded(want)

    # The command line: files in folders, two months, another format and option.
    write_files(archives, f"{scratch}/zips")
    write_files(lookup_files.read_lookup_listing(spark, small_root), f"{scratch}/csv")
    spark.sql(f"CREATE DATABASE told LOCATION '{scratch}/told'")
    cli.main([
        "backfill", "--archives", f"{scratch}/zips", "--lookups", f"{scratch}/csv", "--folder", f"{scratch}/kept", "--dataset", "told",
        "--format", "orc", "--option", "compression=zlib", "--months", "2024-01", "2024-02",
    ])
    part = loads.rollup_fact(flights.where("load_year = 2024 and load_month < 3"), carriers, airports.withColumn("Code", F.col("Code").cast("int")))
    assert rounded(backfill.read_tables(spark, "told")) == rounded(part)
    assert "orc" in spark.sql("SHOW CREATE TABLE told.timeseries_agg_airlane").first()[0].lower()


def test_a_repeated_code_stops_before_any_table(spark, small_root, scratch):
    text = b'"Code","Description"\n"AA","made up"\n"AA","for this test"\n'
    listing = lookup_files.read_lookup_listing(spark, small_root)
    bad = spark.createDataFrame([("z/airlines.csv", len(text), text)], "path string, length long, content binary")
    listing = listing.unionByName(bad.withColumn("modificationTime", F.lit("2030-01-01").cast("timestamp")))
    with pytest.raises(DuplicateCodeError):
        backfill.backfill(tables.read_archives(spark, small_root), listing, scratch, "never_made")
    assert not spark.catalog.databaseExists("never_made")
