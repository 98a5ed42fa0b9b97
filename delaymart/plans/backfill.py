"""Build the warehouse from delivered files alone: archives and lookup files in, warehouse tables out."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.operators.rollups import split_rollup
from delaymart.plans import landing, loads, sinks
from delaymart.plans.lookup_history import check_codes
from delaymart.schemas import ROLLUP_KINDS, ROLLUP_TABLES, UNIFIED_ROLLUP_COLUMNS
from delaymart.sources import lookup_files, raw_files, tables
from delaymart.workspace import run_folder


def store_lookups(listing: DataFrame, folder: str) -> None:
    """Store the newest refresh of both lookups as tables; a repeated code stops it before it writes."""
    lines = lookup_files.lookup_lines(lookup_files.newest_lookups(listing)).persist()
    try:
        check_codes(lines)
        for kind, code in (("carrier", F.col("code")), ("airport", F.col("code").try_cast("int"))):
            rows = lines.where(F.col("lookup") == kind).select(code.alias("Code"), F.col("description").alias("Description"))
            sinks.overwrite_table(rows.where("Code is not null").coalesce(1), tables.table_path(folder, f"{kind}_lookup"))
    finally:
        lines.unpersist()


def rebuild_tables(
    flights: DataFrame, carriers: DataFrame, airports: DataFrame, dataset: str, fmt: str = "parquet", options: dict | None = None
) -> list[str]:
    """Recompute the three daily rollups and replace them as warehouse tables ``dataset.table``."""
    spark = flights.sparkSession
    unified = loads.rollup_fact(flights, carriers, airports).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loads.check_rollups(unified, flights)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{dataset}`")
        names = [f"`{dataset}`.{ROLLUP_TABLES[kind][0]}" for kind in ROLLUP_KINDS]
        for kind, name in zip(ROLLUP_KINDS, names, strict=True):
            sinks.overwrite_catalog_table(split_rollup(unified, kind), name, loads.ROLLUP_PARTITIONS, fmt, options)
    finally:
        unified.unpersist()
    return names


def read_tables(spark: SparkSession, dataset: str) -> DataFrame:
    """The three warehouse tables as one ``rollup``-tagged table."""
    out = None
    for kind, (table, name) in ROLLUP_TABLES.items():
        rows = spark.table(f"`{dataset}`.{table}").withColumnRenamed(name, "name").withColumn("rollup", F.lit(kind))
        rows = rows.select(*UNIFIED_ROLLUP_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


def backfill(
    archives: DataFrame,
    lookups: DataFrame,
    folder: str,
    dataset: str,
    months: tuple[tuple[int, int], tuple[int, int]] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> list[str]:
    """Unpack archives, store the newest lookups, and write the rollups as warehouse tables.

    ``archives`` and ``lookups`` are file listings.  The raw CSV text is kept
    below ``folder``, and the flights are read from there; :func:`rebuild_tables`
    over :func:`~delaymart.sources.raw_files.read_raw_flights` starts from it
    again.  ``months`` (first, last) takes only these load periods.
    """
    spark = archives.sparkSession
    if months:
        archives = landing.archives_in_range(archives, *months)
    store_lookups(lookups, folder)
    raw_files.store_raw_files(archives, f"{folder}/raw")
    flights = raw_files.read_raw_flights(spark, f"{folder}/raw", landing.archive_periods(archives))
    return rebuild_tables(tables.scan_history(flights), tables.read_carriers(spark, folder), tables.read_airports(spark, folder), dataset, fmt, options)


def historical_backfill(spark: SparkSession, root: str, warehouse: str | None = None, dataset: str | None = None) -> DataFrame:
    """Build the three rollup tables from all delivered archives and lookup files."""
    warehouse = warehouse or run_folder(spark, "historical_backfill")
    if dataset is None:
        dataset = f"backfill_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE `{dataset}` LOCATION '{warehouse}/tables'")
    backfill(tables.read_archives(spark, root), lookup_files.read_lookup_listing(spark, root), warehouse, dataset)
    return read_tables(spark, dataset)
