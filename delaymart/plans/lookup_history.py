"""The code lookups of every refresh, and rollups that name flights as of load time.

The history is two tables: ``lookup_lines`` holds each refresh's codes,
``lookup_refreshes`` lists the refreshes.  A refresh counts once it is listed,
which is written last, so a stopped run leaves the history as it was.  When
a refresh stopped being valid is not stored but follows from the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaymart.operators.enrich import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, DuplicateCodeError
from delaymart.operators.rollups import ROLE_NAME_COLUMNS, daily_rollups
from delaymart.plans import loads, sinks
from delaymart.sources import lookup_files as files
from delaymart.sources import tables
from delaymart.workspace import run_folder

HISTORY_COLUMNS = ["lookup", "path", "valid_from", "valid_to", "code", "description", "name"]
FLIGHT_KEYS = {"airline": ("carrier", "Reporting_Airline"), "origin": ("airport", "OriginAirportID"), "dest": ("airport", "DestAirportID")}


def check_codes(lines: DataFrame) -> None:
    """Fail when a code occurs twice in one lookup file."""
    repeated = lines.groupBy("path", "code").agg(F.count(F.lit(1)).alias("n")).where("n > 1").limit(5).collect()
    if repeated:
        raise DuplicateCodeError(f"codes occurring more than once: {[(r.path, r.code) for r in repeated]}")


def extend_history(listing: DataFrame, folder: str) -> int:
    """Add the refreshes that the history in ``folder`` lacks; returns how many.

    A refresh is known by its path.  Nothing is written if a new one repeats a code.
    """
    spark = listing.sparkSession
    listed = f"{folder}/lookup_refreshes"
    known = spark.read.parquet(listed).select("path") if sinks.table_exists(spark, listed) else None
    fresh = listing if known is None else listing.join(known, "path", "left_anti")
    new = files.refreshes(fresh).withColumn("refresh", F.sha1("path"))
    keys = [(r.lookup, r.refresh) for r in new.select("lookup", "refresh").collect()]  # one per delivered file
    if not keys:
        return 0
    lines = files.lookup_lines(fresh).withColumn("refresh", F.sha1("path"))
    check_codes(lines)
    sinks.replace_partitions(lines, f"{folder}/lookup_lines", ["lookup", "refresh"], keys)
    sinks.append_table(new.select("lookup", "path", "valid_from").coalesce(1), listed)
    return len(keys)


def read_refreshes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows (lookup, path, valid_from, valid_to); valid_to is NULL for the refresh in use."""
    following = Window.partitionBy("lookup").orderBy("valid_from", "path")
    return spark.read.parquet(f"{folder}/lookup_refreshes").withColumn("valid_to", F.lead("valid_from").over(following))


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every code of every refresh, with the time in which it was valid."""
    lines = spark.read.parquet(f"{folder}/lookup_lines").select("path", "code", "description", "name")
    return lines.join(read_refreshes(spark, folder), "path").select(*HISTORY_COLUMNS)


def lookup_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Keep the lookups of every delivered refresh, and return them with the time in which each was valid."""
    warehouse = warehouse or run_folder(spark, "lookup_history")
    listing = files.read_lookup_listing(spark, root)
    extend_history(listing, warehouse)
    return read_history(spark, warehouse)


def refreshes_as_of(landings: DataFrame, refreshes: DataFrame) -> DataFrame:
    """For each landing time, the carrier and the airport refresh in use: (landed_at, carrier, airport).

    Both inputs have a row per delivered file, so one ordered pass over them
    together finds each landing's last refresh.  A refresh at the very moment
    of a landing counts.
    """
    marks = refreshes.select("lookup", F.col("valid_from").alias("at"), "path", F.lit(0).alias("landing")).unionByName(
        landings.select(
            F.explode(F.array(*map(F.lit, files.LOOKUP_FILES))).alias("lookup"), F.col("landed_at").alias("at"),
            F.lit(None).cast("string").alias("path"), F.lit(1).alias("landing"),
        )
    )
    so_far = Window.partitionBy("lookup").orderBy("at", "landing", "path").rowsBetween(Window.unboundedPreceding, 0)
    found = marks.withColumn("path", F.last("path", ignorenulls=True).over(so_far)).where("landing = 1")
    return found.groupBy(F.col("at").alias("landed_at")).agg(
        *[F.max(F.when(F.col("lookup") == kind, F.col("path"))).alias(kind) for kind in files.LOOKUP_FILES]
    )


def attach_dated_names(flights: DataFrame, history: DataFrame, refreshes: DataFrame) -> DataFrame:
    """Flights with the three names that were valid when their monthly file landed.

    A name is NULL if the refresh in use lacks the code, or if there was none
    yet.  The flights are not shuffled while the refreshes in use fit a broadcast.
    """
    in_use = refreshes_as_of(flights.select("landed_at").where("landed_at is not null").distinct(), refreshes).persist()
    paths = in_use.select(F.explode(F.array(*files.LOOKUP_FILES)).alias("path")).distinct()
    names = history.join(F.broadcast(paths), "path", "left_semi").select("path", "code", "name")
    size = names.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.concat_ws("", "path", "code", "name"))).alias("bytes")).first()
    fits = size["rows"] <= MAX_BROADCAST_ROWS and (size["bytes"] or 0) <= MAX_BROADCAST_BYTES
    used = in_use.select(F.col("landed_at").alias("_at"), *[F.col(k).alias(f"_{k}") for k in files.LOOKUP_FILES])
    out = flights.join(F.broadcast(used), flights["landed_at"] == used["_at"], "left")
    for role, (kind, key) in FLIGHT_KEYS.items():
        dim = names.select(F.col("path").alias("_path"), F.col("code").alias("_code"), F.col("name").alias(ROLE_NAME_COLUMNS[role]))
        match = (F.col(f"_{kind}") == F.col("_path")) & (F.col(key).cast("string") == F.col("_code"))
        out = out.join(F.broadcast(dim) if fits else dim, match, "left").drop("_path", "_code")
    return out.drop("_at", *[f"_{k}" for k in files.LOOKUP_FILES])


def rebuild_dated(flights: DataFrame, listing: DataFrame, warehouse: str) -> loads.LoadReport:
    """Full rebuild that names each flight by the lookups valid when its file landed.

    Extends the lookup history in ``warehouse`` first; a code repeated within a file stops the load before it writes.
    """
    spark = flights.sparkSession
    extend_history(listing, warehouse)
    named = attach_dated_names(flights, read_history(spark, warehouse), read_refreshes(spark, warehouse))
    return loads.store_rollups(daily_rollups(named), flights, warehouse)


def rebuild_with_dated_lookups(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The three daily rollups of all landed flights, with names as of each flight's landing."""
    warehouse = warehouse or run_folder(spark, "rebuild_with_dated_lookups")
    rebuild_dated(tables.read_landed(spark, root), files.read_lookup_listing(spark, root), warehouse)
    return loads.read_rollups(spark, warehouse)
