"""Daily rollups kept apart by monthly file and by code.

The three rollup tables are added up from these rows.  A new or replaced file
then costs one pass over its own flights, and a lookup refresh costs none.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.functions import airport_name
from delaymart.operators.enrich import prepare_lookups
from delaymart.plans import landing, loads, sinks
from delaymart.schemas import CALENDAR_KEYS, LOAD_PERIOD, UNIFIED_ROLLUP_COLUMNS
from delaymart.sources import archives as arch
from delaymart.sources import tables
from delaymart.workspace import run_folder

CODES = {"airline": "Reporting_Airline", "origin": "OriginAirportID", "dest": "DestAirportID"}
KEYS = [*LOAD_PERIOD, "rollup", *CALENDAR_KEYS, "code"]
COLUMNS = [*KEYS, "n_flights", "n_arr", "n_dep", "total_mins_delay_arr", "total_mins_delay_dep"]


def period_rollups(flights: DataFrame) -> DataFrame:
    """Flights and recorded delays per load period, rollup, day and code, in one pass over the flights."""
    pairs = F.array(*[F.struct(F.lit(kind).alias("rollup"), F.col(c).cast("string").alias("code")) for kind, c in CODES.items()])
    fanned = flights.select(*LOAD_PERIOD, *CALENDAR_KEYS, "ArrDelayMinutes", "DepDelayMinutes", F.inline(pairs))
    return fanned.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("n_flights"),
        F.count("ArrDelayMinutes").alias("n_arr"),
        F.count("DepDelayMinutes").alias("n_dep"),
        F.sum("ArrDelayMinutes").alias("total_mins_delay_arr"),
        F.sum("DepDelayMinutes").alias("total_mins_delay_dep"),
    )


def named_rollups(stored: DataFrame, carriers: DataFrame, airports: DataFrame) -> DataFrame:
    """The ``rollup``-tagged daily rollups: codes named, load periods added up.

    The lookups come from :func:`~delaymart.operators.enrich.prepare_lookups`.
    Codes without a name form one group per day, as in a full rebuild.
    """
    airlines = carriers.select(F.col("Code").alias("carrier_code"), F.col("Description").alias("carrier_name"))
    places = airports.select(F.col("Code").cast("string").alias("airport_code"), airport_name("Description").alias("airport_name"))
    is_airline = F.col("rollup") == "airline"
    named = (
        stored.join(airlines, is_airline & (F.col("code") == F.col("carrier_code")), "left")
        .join(places, ~is_airline & (F.col("code") == F.col("airport_code")), "left")
        .withColumn("name", F.when(is_airline, F.col("carrier_name")).otherwise(F.col("airport_name")))
    )
    return named.groupBy("rollup", *CALENDAR_KEYS, "name").agg(
        F.sum("n_flights").alias("n_flights"),
        F.sum("total_mins_delay_arr").alias("total_mins_delay_arr"),
        F.sum("total_mins_delay_dep").alias("total_mins_delay_dep"),
    ).select(*UNIFIED_ROLLUP_COLUMNS)


def store(flights: DataFrame, path: str) -> None:
    """Replace all stored rows by those of ``flights``."""
    sinks.overwrite_table(period_rollups(flights), path, partition_by=LOAD_PERIOD)


def replace_periods(flights: DataFrame, path: str, periods: list[tuple[int, int]]) -> None:
    """Replace the stored rows of some load periods; ``flights`` holds all flights of these periods and no others."""
    rows = period_rollups(flights).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sinks.replace_partitions(rows, path, LOAD_PERIOD, periods)
    finally:
        rows.unpersist()


def read(spark: SparkSession, path: str) -> DataFrame:
    stored = sinks.read_back(spark, path, COLUMNS)
    return stored.withColumns({c: F.col(c).cast("int") for c in LOAD_PERIOD})


def write_rollups(spark: SparkSession, path: str, carriers: DataFrame, airports: DataFrame, warehouse: str) -> loads.LoadReport:
    """Write the three rollup tables from the stored rows, without reading a flight.

    This is all that a lookup refresh needs.  A repeated code stops it before it writes.
    """
    return loads.store_rollups(named_rollups(read(spark, path), *prepare_lookups(carriers, airports)), None, warehouse)


def land(archives: DataFrame, path: str, carriers: DataFrame, airports: DataFrame, warehouse: str) -> loads.LoadReport:
    """Bring the stored rows and the three tables up to date with delivered archives.

    Each delivered period is replaced as a whole, so ``archives`` holds all of
    its files.  Landing the same archives again changes nothing.  A repeated
    lookup code stops it before it writes.
    """
    prepare_lookups(carriers, airports)
    replace_periods(arch.type_rows(arch.extract_rows(archives)), path, landing.archive_periods(archives))
    return write_rollups(archives.sparkSession, path, carriers, airports, warehouse)


def load_period_rollups(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Daily figures per monthly file and code: the landed history, with the periods of all archives replaced."""
    warehouse = warehouse or run_folder(spark, "load_period_rollups")
    path = f"{warehouse}/period_rollups"
    carriers, airports = tables.read_carriers(spark, root), tables.read_airports(spark, root)
    prepare_lookups(carriers, airports)
    store(tables.read_landed(spark, root), path)
    land(tables.read_archives(spark, root), path, carriers, airports, warehouse)
    return read(spark, path)
