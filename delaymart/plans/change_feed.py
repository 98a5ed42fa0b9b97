"""What a landing changed in the stored daily rollups, row by row.

Dashboards that hold copies of the rollups apply the list instead of reading
the tables again.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.operators.enrich import prepare_lookups
from delaymart.operators.periods import in_months
from delaymart.plans import landing, loads, sinks
from delaymart.schemas import CALENDAR_KEYS, MEASURES, UNIFIED_ROLLUP_COLUMNS
from delaymart.sources import tables
from delaymart.workspace import run_folder

KEYS = ["rollup", *CALENDAR_KEYS, "name"]
SIDES = dict(zip(MEASURES, ("flights", "arr", "dep"), strict=True))
FEED_COLUMNS = [*KEYS, "change", *(f"{side}_{short}" for short in SIDES.values() for side in ("old", "new"))]
# Delay totals closer than this, in minutes, are equal.
TOLERANCE = 0.001


def changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows added, removed or changed between two states of the ``rollup``-tagged daily rollups.

    Both sides are grouped by key together, so a NULL key meets NULL and not
    ``''``, and each side is shuffled once.
    """
    sides = old.withColumn("side", F.lit("old")).unionByName(new.withColumn("side", F.lit("new")))
    merged = sides.groupBy(*KEYS).agg(
        *[F.max(F.when(F.col("side") == side, F.col(m))).alias(f"{side}_{short}") for m, short in SIDES.items() for side in ("old", "new")]
    )

    def differ(short: str) -> F.Column:
        before, after = F.col(f"old_{short}"), F.col(f"new_{short}")
        return (before.isNull() != after.isNull()) | F.coalesce(F.abs(before - after) > TOLERANCE, F.lit(False))

    change = (
        F.when(F.col("old_flights").isNull(), "added")
        .when(F.col("new_flights").isNull(), "removed")
        .when((F.col("old_flights") != F.col("new_flights")) | differ("arr") | differ("dep"), "changed")
    )
    return merged.withColumn("change", change).where("change is not null").select(*FEED_COLUMNS)


def apply_changes(rollups: DataFrame, feed: DataFrame) -> DataFrame:
    """The new state of ``rollup``-tagged rows, from the old one and the list of its changes."""
    held = rollups.withColumn("listed", F.lit(0)).unionByName(
        feed.select(*KEYS, *[F.col(f"new_{short}").alias(m) for m, short in SIDES.items()], F.lit(1).alias("listed"))
    )
    # A listed row replaces the held one; a removed row has no flights.
    newest = held.groupBy(*KEYS).agg(F.max(F.struct("listed", *MEASURES)).alias("row"))
    return newest.select(*KEYS, *[F.col(f"row.{m}").alias(m) for m in MEASURES]).where("n_flights is not null").select(*UNIFIED_ROLLUP_COLUMNS)


def land_and_list_changes(archives: DataFrame, carriers: DataFrame, airports: DataFrame, warehouse: str) -> DataFrame:
    """Land archives, bring the three stored rollups up to date, and return what changed in them.

    ``warehouse`` holds the landed table and the rollups.  Only flight months
    that the delivered periods held before or hold now are computed.  These
    months are noted before anything is replaced, and the list is written before
    the rollups are, so a run after a stopped one still finds every change.
    """
    spark = archives.sparkSession
    prepare_lookups(carriers, airports)  # a repeated code stops the job before it writes
    landed, listed = f"{warehouse}/ontime_landed", f"{warehouse}/rollup_changes"
    periods = landing.archive_periods(archives)
    landing.months_to_refresh(spark, landed, periods)
    landing.land_archives(archives, landed)
    months = landing.months_to_refresh(spark, landed, periods)
    flights = tables.scan_history(landing.read_months(spark, landed, months))
    new = loads.rollup_fact(flights, carriers, airports).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        old = loads.read_rollups(spark, warehouse).where(in_months(months))
        sinks.overwrite_table(changes(old, new), listed)
        loads.replace_months(new, flights, warehouse, months)
    finally:
        new.unpersist()
    landing.months_refreshed(spark, landed)
    return spark.read.parquet(listed).select(*FEED_COLUMNS)


def rollup_change_feed(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Land all archives on top of the landed history and list the rollup rows that this changes."""
    warehouse = warehouse or run_folder(spark, "rollup_change_feed")
    carriers, airports = tables.read_carriers(spark, root), tables.read_airports(spark, root)
    prepare_lookups(carriers, airports)
    landed = f"{warehouse}/ontime_landed"
    landing.store_history(tables.read_landed(spark, root), landed)
    loads.rebuild(tables.scan_history(landing.read_history(spark, landed)), carriers, airports, warehouse)
    return land_and_list_changes(tables.read_archives(spark, root), carriers, airports, warehouse)
