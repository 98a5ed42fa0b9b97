"""Streaming jobs: late-cut daily airline rollup, archive landing, new-month pickup.

Each runs as an incremental Structured Streaming query with a checkpoint
folder, triggered with ``availableNow`` so one run processes everything
that has arrived and stops; the next run resumes from the checkpoint.
Sinks are exactly-once: every write replaces what a replayed batch wrote before.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaymart.functions import flight_day_epoch_seconds
from delaymart.operators.enrich import attach_carrier, prepare_lookup, prepare_lookups
from delaymart.operators.periods import in_months
from delaymart.operators.rollups import daily_rollup
from delaymart.plans import landing, loads, sinks
from delaymart.schemas import AIRLINE_NAME, LANDED_COLUMNS, LANDED_FIELDS, LOAD_PERIOD
from delaymart.sources import archives as arch
from delaymart.sources import tables
from delaymart.streaming.sources import archive_listing_stream, landed_stream
from delaymart.workspace import run_folder

LATE_CUT_DAYS = 40
_KEPT_SCHEMA = T.StructType([T.StructField(n, t) for n, t in LANDED_FIELDS] + [T.StructField("archive", T.StringType())])


def too_late(max_days: int = LATE_CUT_DAYS) -> F.Column:
    """Landed more than ``max_days`` days after the end of the flight day (UTC)."""
    late = F.unix_micros(F.col("landed_at")) > flight_day_epoch_seconds("FlightDate", max_days + 1) * 1_000_000
    # A row without a flight day or landing time cannot be too late.
    return F.coalesce(late, F.lit(False))


def late_cut_daily_airline(
    flights: DataFrame,
    carriers: DataFrame,
    result_path: str,
    dropped_path: str,
    checkpoint: str,
    max_days: int = LATE_CUT_DAYS,
) -> None:
    """Run the late-cut daily airline rollup over a stream of landed flights.

    Rows landing more than ``max_days`` days after their flight day are left
    out, decided row by row, so batch boundaries do not matter.  The rollup
    is a streaming aggregate whose state (one row per day and airline) lives
    in the checkpoint; each trigger rewrites the result table from it, so a
    replayed trigger writes the same table.  Dropped rows are counted per
    load period by a second query into ``dropped_path``.
    """
    late = too_late(max_days)
    kept = attach_carrier(flights.where(~late), carriers)
    rollup = daily_rollup(kept, AIRLINE_NAME)

    def write_result(batch: DataFrame, _batch_id: int) -> None:
        sinks.overwrite_table(batch, result_path, partition_by=loads.ROLLUP_PARTITIONS)

    q1 = (
        rollup.writeStream.outputMode("complete")
        .foreachBatch(write_result)
        .option("checkpointLocation", f"{checkpoint}/rollup")
        .trigger(availableNow=True)
        .start()
    )
    dropped = flights.where(late).groupBy(*LOAD_PERIOD).agg(F.count(F.lit(1)).alias("n_dropped"))

    def write_dropped(batch: DataFrame, _batch_id: int) -> None:
        sinks.overwrite_table(batch, dropped_path)

    q2 = (
        dropped.writeStream.outputMode("complete")
        .foreachBatch(write_dropped)
        .option("checkpointLocation", f"{checkpoint}/dropped")
        .trigger(availableNow=True)
        .start()
    )
    q1.awaitTermination()
    q2.awaitTermination()


STREAM_DAILY_BY_AIRLINE_LATE_CUT_SQL = """
SELECT FlightDate, Year, Month, Quarter, c.Description AS airlane_name, count(*) AS n_flights,
       sum(ArrDelayMinutes) AS total_mins_delay_arr, sum(DepDelayMinutes) AS total_mins_delay_dep
FROM ontime_landed f LEFT JOIN carrier_lookup c ON f.Reporting_Airline = c.Code
WHERE NOT coalesce(epoch_us(landed_at) > epoch_us(CAST(FlightDate + INTERVAL 41 DAY AS TIMESTAMP)), false)
GROUP BY ALL
"""


def stream_daily_by_airline_late_cut(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Streaming daily airline rollup that drops rows landing 40+ days after their flight day."""
    warehouse = warehouse or run_folder(spark, "stream_daily_by_airline_late_cut")
    flights = landed_stream(spark, tables.table_path(root, "ontime_landed"))
    carriers = prepare_lookup(tables.read_carriers(spark, root), "carrier")
    result = f"{warehouse}/timeseries_agg_airlane"
    late_cut_daily_airline(flights, carriers, result, f"{warehouse}/late_rows_dropped", f"{warehouse}/_checkpoints")
    return loads.read_rollup_table(spark, warehouse, "airline")


def land_batch(batch: DataFrame, landed_path: str) -> list[tuple[int, int]]:
    """Land one micro-batch of archives; returns the load periods it delivered.

    An archive is known by its path, whichever stream or checkpoint brought
    it: its rows are kept once beside the landed table, under a key made from the
    path, and a ledger lists it when they are complete.  Archives in the
    ledger are not opened again.  Each delivered period is replaced by all
    rows kept for it, so a month split across batches lands whole and a replayed
    batch leaves the same tables.
    """
    spark = batch.sparkSession
    ledger_path, rows_path = f"{landed_path}_deliveries/archives", f"{landed_path}_deliveries/rows"
    named = batch.dropDuplicates(["path"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        periods = landing.archive_periods(named)
        if not periods:
            return []
        fresh = named
        if sinks.table_exists(spark, ledger_path):
            fresh = named.join(spark.read.parquet(ledger_path).select("path"), "path", "left_anti").select(*named.columns)
        names = arch.with_period(fresh.select("path")).withColumn("archive", F.sha1("path"))
        keys = [tuple(r) for r in names.select(*LOAD_PERIOD, "archive").collect()]  # one per new archive
        if keys:
            rows = arch.extract_rows(fresh)
            typed = arch.type_rows(rows, "path").withColumn("archive", F.sha1("path")).drop("path")
            sinks.replace_partitions(typed, rows_path, [*LOAD_PERIOD, "archive"], keys, cluster=False, listed=True)
            sinks.replace_partitions(names.select("path", "archive"), ledger_path, ["archive"], [(k[-1],) for k in keys], listed=True)
    finally:
        named.unpersist()
    if sinks.table_exists(spark, rows_path):
        kept = spark.read.schema(_KEPT_SCHEMA).parquet(rows_path).where(in_months(periods, *LOAD_PERIOD))
        landing.replace_periods(kept.select(*LANDED_COLUMNS), landed_path, periods)
    return periods


def land_archive_stream(archives: DataFrame, landed_path: str, checkpoint: str) -> None:
    """Land a stream of archives into a load-period partitioned table, each exactly once.

    The file source records which files each micro-batch took, and
    :func:`land_batch` which archives, so a restart neither loses nor repeats
    one, also with a new checkpoint or with two streams that share a table.
    """
    query = (
        archives.writeStream.foreachBatch(lambda batch, _batch_id: land_batch(batch, landed_path) and None)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_archive_landing(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land monthly archives continuously as they arrive, each exactly once."""
    warehouse = warehouse or run_folder(spark, "stream_archive_landing")
    path = f"{warehouse}/ontime_landed"
    archives = archive_listing_stream(spark, tables.table_path(root, "ontime_archives"))
    land_archive_stream(archives, path, f"{warehouse}/_checkpoints/landing")
    return landing.read_history(spark, path)


def pick_up_new_months(
    archives: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    warehouse: str,
    checkpoint: str,
) -> None:
    """For each month newly delivered, land it and recompute the affected rollup months.

    ``warehouse`` holds the landed table and the three rollup tables, and may
    start empty.  Every micro-batch lands its new archives and then recomputes
    each flight month whose rows changed (the period's own month, and months
    of late rows it gained or lost) in all three rollups.  All writes replace
    partitions, so a replayed batch leaves the same tables.  The lookups are
    checked before anything is written.
    """
    prepare_lookups(carriers, airports)
    query = (
        archives.writeStream.foreachBatch(
            lambda batch, _batch_id: pickup_batch(batch, carriers, airports, warehouse)
        )
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def pickup_batch(batch: DataFrame, carriers: DataFrame, airports: DataFrame, warehouse: str) -> None:
    """One micro-batch of :func:`pick_up_new_months`; replaying it leaves the same tables.

    The flight months that the periods held before are noted before the landing
    replaces them, so a replay after a failure between the two steps still
    refreshes months whose late rows the landing removed.
    """
    spark = batch.sparkSession
    landed_path = f"{warehouse}/ontime_landed"
    periods = landing.archive_periods(batch)
    if not periods:
        return
    landing.months_to_refresh(spark, landed_path, periods)
    land_batch(batch, landed_path)
    months = landing.months_to_refresh(spark, landed_path, periods)
    loads.reload_months(
        tables.scan_history(landing.read_months(spark, landed_path, months)), carriers, airports, warehouse, months
    )
    landing.months_refreshed(spark, landed_path)


def new_month_pickup(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land each newly delivered month from a file stream and refresh its rollups.

    Starts from the landed history and a full rebuild of the three tables;
    returns the rollup rows of the delivered months after the stream has
    taken every archive.
    """
    warehouse = warehouse or run_folder(spark, "new_month_pickup")
    landed_path = f"{warehouse}/ontime_landed"
    carriers, airports = tables.read_carriers(spark, root), tables.read_airports(spark, root)
    prepare_lookups(carriers, airports)
    landing.store_history(tables.read_landed(spark, root), landed_path)
    loads.rebuild(tables.scan_history(landing.read_history(spark, landed_path)), carriers, airports, warehouse)
    archives = archive_listing_stream(spark, tables.table_path(root, "ontime_archives"))
    pick_up_new_months(archives, carriers, airports, warehouse, f"{warehouse}/_checkpoints/pickup")
    periods = landing.archive_periods(tables.read_archives(spark, root))
    return loads.read_rollups(spark, warehouse).where(in_months(periods))
