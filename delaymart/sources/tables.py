"""Scans of the stored tables: landed flights, code lookups, archive listings.

A table is addressed by a root folder and a name; ``{root}/{name}.parquet``
may be a single Parquet file or a partitioned directory.  Scans are lazy and
declare only what they need, so Catalyst prunes columns and pushes filters
(including load-period partition filters) down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.schemas import LANDED_COLUMNS, ROLLUP_INPUT_COLUMNS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_landed(spark: SparkSession, root: str, name: str = "ontime_landed") -> DataFrame:
    """All landed flight rows, every load period, in the landed column order."""
    return read_table(spark, root, name).select(*LANDED_COLUMNS)


def scan_history(landed: DataFrame) -> DataFrame:
    """Every landed month as one table, narrowed to the eleven rollup columns.

    Rows of every load period are kept, later increments included, and
    repeated rows stay: the rollups count them.
    """
    return landed.select(*ROLLUP_INPUT_COLUMNS)


def scan_load_period(landed: DataFrame, year: int, month: int) -> DataFrame:
    """Rows of one landed monthly file, chosen by its load period.

    The filter is on the load-period columns, which are the partition
    columns of a landed table, so only that month's files are listed and
    read.  Late rows of earlier flight months in that file are included.
    """
    return landed.where(
        (F.col("load_year") == F.lit(year)) & (F.col("load_month") == F.lit(month))
    ).select(*ROLLUP_INPUT_COLUMNS)


def read_carriers(spark: SparkSession, root: str, name: str = "carrier_lookup") -> DataFrame:
    return read_table(spark, root, name).select(
        F.col("Code").cast("string").alias("Code"),
        F.col("Description").cast("string").alias("Description"),
    )


def read_airports(spark: SparkSession, root: str, name: str = "airport_lookup") -> DataFrame:
    return read_table(spark, root, name).select(
        F.col("Code").cast("int").alias("Code"),
        F.col("Description").cast("string").alias("Description"),
    )


def read_archives(spark: SparkSession, root: str, name: str = "ontime_archives") -> DataFrame:
    """Monthly ZIP archives as a listing: path, modificationTime, length, content."""
    return read_table(spark, root, name).select("path", "modificationTime", "length", "content")


def read_archive_files(spark: SparkSession, landing_dir: str, pattern: str = "*.zip") -> DataFrame:
    """Monthly ZIP archives straight from a landing folder, one row per file."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
        .select("path", "modificationTime", "length", "content")
    )
