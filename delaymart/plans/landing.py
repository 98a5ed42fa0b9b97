"""Landing monthly archives into the flight history.

The landed table is Parquet partitioned by load period
(``load_year``/``load_month``).  Landing replaces exactly the periods of the
archives it lands and keeps every other period, so a rerun leaves the same
table.  A period delivered in several archives is the union of them.

Files also carry late flights of earlier months.  A small table beside the
landed one lists which flight months each load period holds, so that a job for
one flight month reads only the periods that have it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.functions import month_index
from delaymart.operators.periods import in_months, period_range
from delaymart.plans.sinks import overwrite_table, read_back, replace_partitions, table_exists
from delaymart.schemas import LANDED_COLUMNS, LOAD_PERIOD
from delaymart.sources import archives as arch


MONTHS_SUFFIX = "_months"
FLIGHT_MONTH = ["Year", "Month"]


class MissingMonthError(RuntimeError):
    """A month of the requested range has no archive."""


@dataclass
class LandingReport:
    periods: list[tuple[int, int]]
    # Table of unparseable fields per archive and column.
    dirty_fields: str | None = None


def archive_periods(archives: DataFrame) -> list[tuple[int, int]]:
    """Distinct load periods of the archives, read from their paths only."""
    with_p = arch.with_period(archives.select("path"))
    no_period = F.col("load_year").isNull() | F.col("load_month").isNull()
    bad = [r["path"] for r in with_p.where(no_period).select("path").limit(5).collect()]
    if bad:
        raise arch.ArchiveError(f"archive paths without a _YYYY_M.zip period: {bad}")
    return sorted((r["load_year"], r["load_month"]) for r in with_p.select(*LOAD_PERIOD).distinct().collect())


def store_history(landed: DataFrame, path: str) -> None:
    """Write flight rows as a landed table partitioned by load period."""
    overwrite_table(landed.select(*LANDED_COLUMNS), path, partition_by=LOAD_PERIOD, cluster=False)
    months = read_history(landed.sparkSession, path).select(*LOAD_PERIOD, *FLIGHT_MONTH).distinct()
    overwrite_table(months, f"{path}{MONTHS_SUFFIX}", partition_by=LOAD_PERIOD)


def replace_periods(rows: DataFrame, path: str, periods: list[tuple[int, int]]) -> None:
    """Replace load periods of a landed table, and what is noted of their flight months.

    Periods that the table already holds without a note are noted first.
    """
    spark = rows.sparkSession
    if table_exists(spark, path):
        _note_months(spark, path, _unnoted_periods(spark, path))
    replace_partitions(rows, path, LOAD_PERIOD, periods, cluster=False)
    _note_months(spark, path, periods)


def _note_months(spark: SparkSession, path: str, periods: list[tuple[int, int]]) -> None:
    landed = read_history(spark, path).where(in_months(periods, *LOAD_PERIOD))
    replace_partitions(landed.select(*LOAD_PERIOD, *FLIGHT_MONTH).distinct(), f"{path}{MONTHS_SUFFIX}", LOAD_PERIOD, periods)


def _unnoted_periods(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """Load periods of a landed table whose flight months are not noted beside it."""
    kept = f"{path}{MONTHS_SUFFIX}"
    held = {tuple(r) for r in read_history(spark, path).select(*LOAD_PERIOD).distinct().collect()}
    if table_exists(spark, kept):
        held -= {tuple(r) for r in spark.read.parquet(kept).select(*LOAD_PERIOD).distinct().collect()}
    return sorted(held, key=str)


def flight_months(spark: SparkSession, path: str) -> DataFrame:
    """Which flight months (Year, Month) each load period of a landed table holds."""
    kept = f"{path}{MONTHS_SUFFIX}"
    columns = [F.col(c).cast("int").alias(c) for c in (*LOAD_PERIOD, *FLIGHT_MONTH)]
    months = read_history(spark, path).where(in_months(_unnoted_periods(spark, path), *LOAD_PERIOD)).select(*columns)
    if table_exists(spark, kept):
        months = months.unionByName(spark.read.parquet(kept).select(*columns))
    return months.distinct()


def months_to_refresh(spark: SparkSession, path: str, periods: list[tuple[int, int]]) -> list[tuple]:
    """Flight months that the given load periods hold, and those noted by earlier calls.

    Call it before replacing the periods and again afterwards: the months are
    noted beside the landed table until :func:`months_refreshed`, so that a run
    after a stopped one still refreshes months whose late rows are gone.
    """
    noted, months = f"{path}_to_refresh", set()
    if table_exists(spark, path):
        held = flight_months(spark, path).where(in_months(periods, *LOAD_PERIOD))
        months |= {tuple(r) for r in held.select(*FLIGHT_MONTH).distinct().collect()}
    if table_exists(spark, noted):
        months |= {tuple(r) for r in spark.read.parquet(noted).collect()}
    _write_months(spark, noted, months)
    return sorted(months, key=str)


def months_refreshed(spark: SparkSession, path: str) -> None:
    """All rollups are up to date: no month is left to refresh."""
    _write_months(spark, f"{path}_to_refresh", set())


def _write_months(spark: SparkSession, path: str, months: set[tuple]) -> None:
    rows = spark.createDataFrame(sorted(months, key=str), "Year int, Month int")
    overwrite_table(rows.coalesce(1), path)


def read_months(spark: SparkSession, path: str, months: list[tuple[int, int]]) -> DataFrame:
    """All flights of the given flight months, from the load periods that hold them only."""
    periods = flight_months(spark, path).where(in_months(months)).select(*LOAD_PERIOD).distinct().collect()
    return read_history(spark, path).where(in_months([tuple(p) for p in periods], *LOAD_PERIOD) & in_months(months))


def read_history(spark, path: str) -> DataFrame:
    stored = read_back(spark, path, LANDED_COLUMNS)
    return stored.withColumn("load_year", F.col("load_year").cast("int")).withColumn(
        "load_month", F.col("load_month").cast("int")
    ).select(*LANDED_COLUMNS)


def land_archives(archives: DataFrame, landed_path: str) -> LandingReport:
    """Extract, type and land archives, replacing each of their load periods.

    The extracted text rows are persisted once and used twice: for the table
    of unparseable fields per archive, written beside the landed one, and for
    the typed write.
    """
    periods = archive_periods(archives)
    if not periods:
        return LandingReport(periods=[])
    raw = arch.extract_rows(archives).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        dirty = f"{landed_path}_dirty_fields"
        overwrite_table(arch.dirty_fields(raw), dirty)
        replace_periods(arch.type_rows(raw), landed_path, periods)
    finally:
        raw.unpersist()
    return LandingReport(periods=periods, dirty_fields=dirty)


def merged_history(landed: DataFrame, archives: DataFrame) -> DataFrame:
    """The landed rows after landing ``archives``, as one lazy table.

    Rows of periods no archive delivers are kept; every archive row is
    added.  Writing this once equals storing the history and then replacing
    the archives' periods, with half the writing.
    """
    periods = archive_periods(archives)
    kept = landed.select(*LANDED_COLUMNS).where(~in_months(periods, *LOAD_PERIOD))
    return kept.unionByName(arch.type_rows(arch.extract_rows(archives)))


def archives_in_range(archives: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    with_p = arch.with_period(archives)
    idx = month_index("load_year", "load_month")
    lo, hi = first[0] * 12 + first[1], last[0] * 12 + last[1]
    return with_p.where((idx >= lo) & (idx <= hi)).select(*archives.columns)


def range_coverage(spark, archives: DataFrame, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """Per month of the range: how many archives deliver it (0 when missing)."""
    per_period = (
        arch.with_period(archives.select("path"))
        .groupBy(*LOAD_PERIOD)
        .agg(F.count(F.lit(1)).alias("n_archives"))
    )
    return (
        period_range(spark, first, last)
        .join(per_period, LOAD_PERIOD, "left")
        .select(*LOAD_PERIOD, F.coalesce("n_archives", F.lit(0)).cast("long").alias("n_archives"))
    )


def land_range(
    spark,
    archives: DataFrame,
    landed_path: str,
    first: tuple[int, int],
    last: tuple[int, int],
) -> LandingReport:
    """Land the archives of periods ``first``..``last``; fail first if a month has none."""
    coverage = range_coverage(spark, archives, first, last)
    missing = coverage.where(F.col("n_archives") == 0).orderBy(*LOAD_PERIOD).collect()
    if missing:
        raise MissingMonthError(
            f"no archive for {[(r['load_year'], r['load_month']) for r in missing]}; nothing landed"
        )
    return land_archives(archives_in_range(archives, first, last), landed_path)
