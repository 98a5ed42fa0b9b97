"""Jobs over the monthly archives: inspection, extraction, landing and
re-delivery handling.

Archives come as a listing with the ``binaryFile`` columns (path,
modificationTime, length, content).  Jobs that land write into a fresh run
folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.operators import enrich, rollups
from delaymart.plans import landing, loads, sinks
from delaymart.plans.common import airport_name_sql, carriers_only
from delaymart.plans.rollup_jobs import daily_by_airline
from delaymart.schemas import AIRLINE_NAME, FLIGHT_COLUMNS, LOAD_PERIOD, STANDARD_HEADER
from delaymart.sources import archives as arch
from delaymart.sources import inference, tables
from delaymart.workspace import run_folder


def archive_members(spark: SparkSession, root: str) -> DataFrame:
    """Members of every archive, flagging the CSV member that landing uses."""
    return arch.archive_members(tables.read_archives(spark, root))


def header_order_report(spark: SparkSession, root: str) -> DataFrame:
    """Archives whose CSV header order differs from the standard order."""
    headers = arch.archive_headers(tables.read_archives(spark, root))
    standard = F.array(*[F.lit(c) for c in STANDARD_HEADER])
    return headers.select(
        "path", "header", F.coalesce(F.col("header") == standard, F.lit(False)).alias("standard")
    )


def extract_archives(spark: SparkSession, root: str) -> DataFrame:
    """Each archive's CSV data lines as text fields bound by header name."""
    raw = arch.extract_rows(tables.read_archives(spark, root))
    return raw.select("path", "line_number", *FLIGHT_COLUMNS)


def dirty_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Per archive and typed column, fields a lenient load would turn into NULL."""
    return arch.dirty_fields(arch.extract_rows(tables.read_archives(spark, root)))


def ingest_archives(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Every archive's rows typed and tagged with their load period, ready to land.

    Fields that do not parse become NULL; how many, per archive and column, is
    written to ``dirty_fields`` in ``warehouse``.
    """
    warehouse = warehouse or run_folder(spark, "ingest_archives")
    raw = arch.extract_rows(tables.read_archives(spark, root))
    sinks.overwrite_table(arch.dirty_fields(raw), f"{warehouse}/dirty_fields")
    return arch.type_rows(raw)


def infer_archive_schema(spark: SparkSession, root: str) -> DataFrame:
    """Archive rows with column types inferred from the data, on request."""
    raw = arch.extract_rows(tables.read_archives(spark, root)).select("path", "line_number", *FLIGHT_COLUMNS)
    types = inference.infer_types(raw, FLIGHT_COLUMNS)
    return inference.apply_types(raw, types)


def _staged_history(spark: SparkSession, root: str, warehouse: str) -> str:
    path = f"{warehouse}/ontime_landed"
    landing.store_history(tables.read_landed(spark, root), path)
    return path


def land_months_replace(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land all archives into the flight history, replacing their load periods.

    The history is first stored as a landed table partitioned by load
    period; the archives then replace the periods they deliver.  Running the
    landing again leaves the same rows.
    """
    warehouse = warehouse or run_folder(spark, "land_months_replace")
    path = _staged_history(spark, root, warehouse)
    landing.land_archives(tables.read_archives(spark, root), path)
    return landing.read_history(spark, path)


def ingest_and_rebuild(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land all archives, then rebuild the three daily rollups from the merged history.

    The merged history (periods no archive delivers, plus every archive
    row) is written once as the landed table, then rolled up.
    """
    warehouse = warehouse or run_folder(spark, "ingest_and_rebuild")
    path = f"{warehouse}/ontime_landed"
    carriers, airports = tables.read_carriers(spark, root), tables.read_airports(spark, root)
    enrich.prepare_lookups(carriers, airports)  # a repeated code stops the job before it writes
    landing.store_history(
        landing.merged_history(tables.read_landed(spark, root), tables.read_archives(spark, root)), path
    )
    merged = tables.scan_history(landing.read_history(spark, path))
    loads.rebuild(merged, carriers, airports, warehouse)
    return loads.read_rollups(spark, warehouse)


RANGE_FIRST, RANGE_LAST = (2023, 12), (2024, 2)


def ingest_range(
    spark: SparkSession,
    root: str,
    first: tuple[int, int] = RANGE_FIRST,
    last: tuple[int, int] = RANGE_LAST,
    warehouse: str | None = None,
) -> DataFrame:
    """Land the archives of a period range and report each month of the range.

    Fails before landing anything when a month of the range has no archive.
    The report's row counts are read from what was landed.
    """
    warehouse = warehouse or run_folder(spark, "ingest_range")
    path = f"{warehouse}/ontime_landed"
    archives = tables.read_archives(spark, root)
    coverage = landing.range_coverage(spark, archives, first, last)
    missing = [
        (r["load_year"], r["load_month"])
        for r in coverage.where(F.col("n_archives") == 0).collect()
    ]
    if not missing:
        landing.land_range(spark, archives, path, first, last)
        counts = landing.read_history(spark, path).groupBy(*LOAD_PERIOD).agg(F.count(F.lit(1)).alias("n_rows"))
    else:
        counts = (
            arch.with_period(arch.extract_rows(landing.archives_in_range(archives, first, last)))
            .groupBy(*LOAD_PERIOD).agg(F.count(F.lit(1)).alias("n_rows"))
        )
    return (
        landing.range_coverage(spark, archives, first, last)
        .join(counts, LOAD_PERIOD, "left")
        .select(
            *LOAD_PERIOD, "n_archives",
            F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
            (F.col("n_archives") == 0).alias("missing"),
        )
    )


REDELIVERY = (2023, 12)


def _archive_rows_of_period(spark: SparkSession, root: str, period: tuple[int, int]) -> DataFrame:
    with_p = arch.with_period(tables.read_archives(spark, root))
    picked = with_p.where((F.col("load_year") == period[0]) & (F.col("load_month") == period[1]))
    return arch.type_rows(arch.extract_rows(picked.select("path", "modificationTime", "length", "content")))


def redelivery_diff(spark: SparkSession, root: str, period: tuple[int, int] = REDELIVERY) -> DataFrame:
    """Landed copy against re-delivered archives of one period, per day and carrier code."""
    keys = ["FlightDate", "Reporting_Airline"]
    old = (
        tables.read_landed(spark, root)
        .where((F.col("load_year") == period[0]) & (F.col("load_month") == period[1]))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("old_flights"), F.sum("ArrDelayMinutes").alias("old_arr"))
    )
    new = (
        _archive_rows_of_period(spark, root, period)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("new_flights"), F.sum("ArrDelayMinutes").alias("new_arr"))
    )
    o, n = old.alias("o"), new.alias("n")
    cond = F.col("o.FlightDate").eqNullSafe(F.col("n.FlightDate")) & F.col("o.Reporting_Airline").eqNullSafe(
        F.col("n.Reporting_Airline")
    )
    joined = o.join(n, cond, "full")
    old_f = F.coalesce(F.col("o.old_flights"), F.lit(0)).cast("long")
    new_f = F.coalesce(F.col("n.new_flights"), F.lit(0)).cast("long")
    return joined.select(
        F.coalesce(F.col("o.FlightDate"), F.col("n.FlightDate")).alias("FlightDate"),
        F.when(F.col("o.old_flights").isNotNull(), F.col("o.Reporting_Airline"))
        .otherwise(F.col("n.Reporting_Airline")).alias("Reporting_Airline"),
        old_f.alias("old_flights"),
        new_f.alias("new_flights"),
        F.col("o.old_arr").alias("old_arr"),
        F.col("n.new_arr").alias("new_arr"),
        ((old_f != new_f) | ~F.col("o.old_arr").eqNullSafe(F.col("n.new_arr"))).alias("changed"),
    )


def replace_month_partition(
    spark: SparkSession, root: str, period: tuple[int, int] = REDELIVERY, warehouse: str | None = None
) -> DataFrame:
    """Replace one month of the stored airline rollup with a re-delivered month.

    The correction is the airline rollup of the period's archive rows whose
    flight month is that period.  Only that month's partition is
    overwritten, so a rerun leaves the same table.
    """
    warehouse = warehouse or run_folder(spark, "replace_month_partition")
    path = f"{warehouse}/timeseries_agg_airlane"
    carriers = carriers_only(spark, root)
    sinks.overwrite_table(daily_by_airline(spark, root), path, partition_by=loads.ROLLUP_PARTITIONS)
    rows = _archive_rows_of_period(spark, root, period).where(
        (F.col("Year") == period[0]) & (F.col("Month") == period[1])
    )
    correction = rollups.daily_rollup(enrich.attach_carrier(rows, carriers), AIRLINE_NAME)
    sinks.replace_partitions(correction, path, loads.ROLLUP_PARTITIONS, [period])
    return loads.read_rollup_table(spark, warehouse, "airline")


REFRESH_LOOKUPS_SQL = f"""
SELECT 'carrier' AS lookup, Code AS code, Description AS description, Description AS name FROM carrier_lookup
UNION ALL
SELECT 'airport', CAST(Code AS VARCHAR), Description, {airport_name_sql('Description')} FROM airport_lookup
"""


def refresh_lookups(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Replace both stored lookups wholesale, typed; fail on a repeated code.

    Returns both lookups read back, with each code's dimension name.
    """
    warehouse = warehouse or run_folder(spark, "refresh_lookups")
    carriers, airports = tables.read_carriers(spark, root), tables.read_airports(spark, root)
    for df, kind in ((carriers, "carrier"), (airports, "airport")):
        stats = enrich.lookup_stats(df)
        if stats.duplicate_codes:
            raise enrich.DuplicateCodeError(f"{kind} lookup has {stats.duplicate_codes} repeated code(s)")
    sinks.overwrite_table(carriers, tables.table_path(warehouse, "carrier_lookup"))
    sinks.overwrite_table(airports, tables.table_path(warehouse, "airport_lookup"))
    stored_c = tables.read_carriers(spark, warehouse)
    stored_a = tables.read_airports(spark, warehouse)
    return enrich.carrier_dim(stored_c).select(
        F.lit("carrier").alias("lookup"), F.col("airlane_id").alias("code"),
        F.col("airlane_name").alias("description"), F.col("airlane_name").alias("name"),
    ).unionByName(
        enrich.airport_dim(stored_a).select(
            F.lit("airport").alias("lookup"), F.col("airport_id").cast("string").alias("code"),
            F.col("Description").alias("description"), F.col("Airport_name").alias("name"),
        )
    )
