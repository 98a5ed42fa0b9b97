"""The three daily rollups published together, as numbered versions.

A version is one folder with all three rollups.  Readers find the current one
in a log, to which publishing adds a line after the folder is complete.  They
thus move from one version of all three tables to the next in one step, and a
load that stops halfway changes nothing for them.  No version is ever altered.

One load may publish into a folder at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from delaymart.operators.enrich import prepare_lookups
from delaymart.operators.periods import in_months
from delaymart.operators.rollups import split_rollup
from delaymart.plans import loads, period_rollups, sinks
from delaymart.schemas import LOAD_PERIOD, ROLLUP_TABLES, UNIFIED_ROLLUP_COLUMNS
from delaymart.sources import archives as arch
from delaymart.sources import tables
from delaymart.workspace import run_folder

# ``entry`` numbers the lines; the last one names the current version.  ``delivered``
# lists the archives of a landed period, and is NULL where an earlier version was restored.
LOG = "entry int, version int, load_year int, load_month int, delivered array<string>"


def read_log(spark: SparkSession, folder: str) -> list[Row]:
    """All lines of the log, oldest first: one per landed month or restored version."""
    if not sinks.table_exists(spark, f"{folder}/log"):
        return []
    return spark.read.schema(LOG).parquet(f"{folder}/log").orderBy("entry").collect()


def _add_line(spark: SparkSession, folder: str, version: int, period: tuple, delivered: list[str] | None) -> None:
    line = (len(read_log(spark, folder)), version, *period, delivered)
    # A single file, which appears under its name only once it is whole.
    sinks.append_table(spark.createDataFrame([line], LOG).coalesce(1), f"{folder}/log")


def _publish(unified: DataFrame, folder: str, period: tuple, delivered: list[str]) -> int:
    """Write the next version, check it, and make it current."""
    spark = unified.sparkSession
    version = max((line.version for line in read_log(spark, folder)), default=-1) + 1
    unified = unified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loads.check_rollups(unified)
        sinks.overwrite_table(unified, f"{folder}/versions/version={version}", ["rollup"], cluster=False)
    finally:
        unified.unpersist()
    _add_line(spark, folder, version, period, delivered)
    return version


def publish_history(landed: DataFrame, carriers: DataFrame, airports: DataFrame, folder: str) -> int | None:
    """Publish version 0 from all landed flights; a folder that has versions is left as it is."""
    spark = landed.sparkSession
    lookups = prepare_lookups(carriers, airports)
    if read_log(spark, folder):
        return None
    stored = f"{folder}/period_rollups"
    period_rollups.store(landed, stored)
    return _publish(period_rollups.named_rollups(period_rollups.read(spark, stored), *lookups), folder, (None, None), [])


def publish_archives(archives: DataFrame, carriers: DataFrame, airports: DataFrame, folder: str) -> list[int]:
    """Land archives month by month in calendar order and publish a version after each; returns the new versions.

    A month is landed from all its archives, and only their flights are read.
    It is passed over if the same archives (by path, time and length) were the
    last ones landed for it.  A repeated lookup code stops the load before it writes.
    """
    spark = archives.sparkSession
    lookups = prepare_lookups(carriers, airports)
    landed = {(line.load_year, line.load_month): line.delivered for line in read_log(spark, folder) if line.delivered}
    identity = F.concat_ws(" ", "path", F.unix_micros("modificationTime").cast("string"), F.col("length").cast("string"))
    listing = arch.with_period(archives.select("path", "modificationTime", "length")).groupBy(*LOAD_PERIOD)
    delivered = {(r.load_year, r.load_month): r.files for r in listing.agg(F.sort_array(F.collect_list(identity)).alias("files")).collect()}
    if (None, None) in delivered:
        raise arch.ArchiveError(f"archive paths without a _YYYY_M.zip period: {delivered[None, None][:5]}")
    stored, versions = f"{folder}/period_rollups", []
    for period in sorted(delivered):
        if landed.get(period) == delivered[period]:
            continue
        files = arch.with_period(archives).where(in_months([period], *LOAD_PERIOD)).select(*archives.columns)
        period_rollups.replace_periods(arch.type_rows(arch.extract_rows(files)), stored, [period])
        unified = period_rollups.named_rollups(period_rollups.read(spark, stored), *lookups)
        versions.append(_publish(unified, folder, period, delivered[period]))
    return versions


def restore_version(spark: SparkSession, folder: str, version: int) -> None:
    """Make an earlier version the current one.  The next landed month is published on top of all landed months."""
    if version not in {line.version for line in read_log(spark, folder)}:
        raise ValueError(f"version {version} was never published")
    _add_line(spark, folder, version, (None, None), None)


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """All three rollups of one version, ``rollup``-tagged; by default of the current one."""
    log = read_log(spark, folder)
    if not log:
        raise ValueError(f"nothing was published in {folder}")
    version = log[-1].version if version is None else version
    if version not in {line.version for line in log}:
        raise ValueError(f"version {version} was never published")
    return spark.read.parquet(f"{folder}/versions/version={version}").select(*UNIFIED_ROLLUP_COLUMNS)


def register_views(spark: SparkSession, folder: str) -> int:
    """Offer the three tables of the current version as temporary views of this session; returns its number.

    All three show the same version until the next call.
    """
    version = read_log(spark, folder)[-1].version
    unified = read_version(spark, folder, version)
    for kind, (table, _) in ROLLUP_TABLES.items():
        split_rollup(unified, kind).createOrReplaceTempView(table)
    return version


def version_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, flights and delay totals of each rollup in each published version."""
    lines = [(v.version, v.load_year, v.load_month) for v in read_log(spark, folder) if v.delivered is not None]
    published = spark.createDataFrame(lines, "version int, load_year int, load_month int")
    sums = spark.read.parquet(f"{folder}/versions").groupBy(F.col("version").cast("int").alias("version"), "rollup").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.sum(c).alias(c) for c in ("n_flights", "total_mins_delay_arr", "total_mins_delay_dep")],
    )
    # A folder that a stopped load left behind has no line in the log.
    return sums.join(F.broadcast(published), "version").select(
        "version", *LOAD_PERIOD, "rollup", "n_rows", "n_flights", "total_mins_delay_arr", "total_mins_delay_dep"
    )


def publish_rollup_versions(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Publish the landed history, then a version for each month that the archives deliver."""
    folder = f"{warehouse or run_folder(spark, 'publish_rollup_versions')}/published"
    lookups = tables.read_carriers(spark, root), tables.read_airports(spark, root)
    publish_history(tables.read_landed(spark, root), *lookups, folder)
    publish_archives(tables.read_archives(spark, root), *lookups, folder)
    return version_summary(spark, folder)
