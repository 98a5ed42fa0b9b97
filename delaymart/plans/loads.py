"""End-to-end loads of the three daily rollup tables.

``rebuild`` recomputes all three tables from every landed flight and
replaces them; ``load_month`` recomputes one flight month and replaces only
that month in each table, so rerunning it changes nothing.  Both validate
the lookups and the computed rollups before the first write: the three
tables share no commit, so nothing is written unless all three are ready.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaymart.operators.enrich import attach_names, prepare_lookups
from delaymart.operators.periods import in_months
from delaymart.operators.rollups import daily_rollups, split_rollup
from delaymart.plans.sinks import append_table, overwrite_table, read_back, replace_partitions
from delaymart.schemas import ROLLUP_KINDS, ROLLUP_TABLES, UNIFIED_ROLLUP_COLUMNS, rollup_columns

ROLLUP_PARTITIONS = ["Year", "Month"]


class InconsistentRollupError(RuntimeError):
    """The three rollups do not account for the same flights."""


@dataclass
class LoadReport:
    """What a load wrote and what it found on the way."""

    tables: dict[str, str]
    months: list[tuple[int, int]] = field(default_factory=list)
    late_periods: list[tuple[int, int, int]] = field(default_factory=list)


def rollup_fact(flights: DataFrame, carriers: DataFrame, airports: DataFrame, check_unique: bool = True) -> DataFrame:
    """All three daily rollups of ``flights`` as one ``rollup``-tagged table."""
    carriers, airports = prepare_lookups(carriers, airports, check_unique=check_unique)
    named = attach_names(flights, carriers, airports)
    return daily_rollups(named)


def check_rollups(unified: DataFrame, flights: DataFrame | None = None) -> None:
    """Fail when, in some month, a rollup does not account for every flight.

    The three rollups must count the same flights per month; with
    ``flights`` given, the counts must also add up to its rows, counted
    without reading a column.  A left join cannot lose a flight, so an equal
    total shows that none was doubled.  A NULL month counts like any other.
    """
    per_month = unified.groupBy("Year", "Month").pivot("rollup", ROLLUP_KINDS).agg(F.sum("n_flights"))
    agree = F.col("airline").eqNullSafe(F.col("origin")) & F.col("airline").eqNullSafe(F.col("dest"))
    bad = per_month.where(~agree).limit(5).collect()
    if bad:
        raise InconsistentRollupError(f"rollups do not account for every flight: {[r.asDict() for r in bad]}")
    if flights is not None:
        counted = per_month.agg(F.sum("airline")).first()[0] or 0
        rows = flights.count()
        if counted != rows:
            raise InconsistentRollupError(f"rollups account for {counted} flights, the input has {rows}")


def table_paths(warehouse: str) -> dict[str, str]:
    return {kind: f"{warehouse.rstrip('/')}/{ROLLUP_TABLES[kind][0]}" for kind in ROLLUP_KINDS}


def read_rollup_table(spark, warehouse: str, kind: str) -> DataFrame:
    name_column = ROLLUP_TABLES[kind][1]
    stored = read_back(spark, table_paths(warehouse)[kind], rollup_columns(name_column))
    return stored.select(
        "FlightDate", F.col("Year").cast("int").alias("Year"), F.col("Month").cast("int").alias("Month"),
        "Quarter", name_column, "n_flights", "total_mins_delay_arr", "total_mins_delay_dep",
    )


def read_rollups(spark, warehouse: str) -> DataFrame:
    """The three stored tables as one ``rollup``-tagged table."""
    parts = []
    for kind in ROLLUP_KINDS:
        name_column = ROLLUP_TABLES[kind][1]
        parts.append(
            read_rollup_table(spark, warehouse, kind)
            .withColumnRenamed(name_column, "name")
            .withColumn("rollup", F.lit(kind))
            .select(*UNIFIED_ROLLUP_COLUMNS)
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rebuild(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    warehouse: str,
    check_unique: bool = True,
) -> LoadReport:
    """Full rebuild: recompute the three daily rollups and replace all three tables.

    ``flights`` is every landed row, whatever its load period.  The fact is
    scanned and aggregated once; the aggregate (one row per day and name) is
    persisted, checked, then written three times.
    """
    return store_rollups(rollup_fact(flights, carriers, airports, check_unique), flights if check_unique else None, warehouse)


def store_rollups(unified: DataFrame, flights: DataFrame | None, warehouse: str) -> LoadReport:
    """Check the ``rollup``-tagged rows against ``flights``, then replace all three tables with them."""
    unified = unified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_rollups(unified, flights)
        paths = table_paths(warehouse)
        for kind in ROLLUP_KINDS:
            overwrite_table(split_rollup(unified, kind), paths[kind], partition_by=ROLLUP_PARTITIONS)
    finally:
        unified.unpersist()
    return LoadReport(tables=paths)


def late_rows_in_load_period(landed: DataFrame, year: int, month: int) -> list[tuple[int, int, int]]:
    """Flight months other than (year, month) found in that load period's file.

    Returns (Year, Month, rows) for each; the month job reports them and
    leaves them to their own months.
    """
    rows = (
        landed.where((F.col("load_year") == year) & (F.col("load_month") == month))
        .where(~((F.col("Year") == year) & (F.col("Month") == month)))
        .groupBy("Year", "Month").count()
        .orderBy("Year", "Month")
        .collect()
    )
    return [(r["Year"], r["Month"], r["count"]) for r in rows]


def load_month(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    warehouse: str,
    year: int,
    month: int,
    mode: str = "replace",
    check_unique: bool = True,
) -> LoadReport:
    """Monthly increment for flight month (year, month).

    ``flights`` may hold any rows; only those whose stored Year and Month are
    the requested month are rolled up, whatever file they came in.  In the
    default ``replace`` mode that month is replaced in all three tables and
    other months are untouched, so a rerun changes nothing.  ``append`` mode
    adds the month's rows again on each run, as a plain append sink does.
    """
    month_rows = flights.where((F.col("Year") == year) & (F.col("Month") == month))
    unified = rollup_fact(month_rows, carriers, airports, check_unique).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_rollups(unified, month_rows if check_unique else None)
        paths = table_paths(warehouse)
        for kind in ROLLUP_KINDS:
            rows = split_rollup(unified, kind)
            if mode == "replace":
                replace_partitions(rows, paths[kind], ROLLUP_PARTITIONS, [(year, month)])
            elif mode == "append":
                append_table(rows, paths[kind], partition_by=ROLLUP_PARTITIONS)
            else:
                raise ValueError(f"unknown mode {mode!r}; use 'replace' or 'append'")
    finally:
        unified.unpersist()
    return LoadReport(tables=paths, months=[(year, month)])


def reload_months(
    flights: DataFrame,
    carriers: DataFrame,
    airports: DataFrame,
    warehouse: str,
    months: list[tuple[int, int]],
    check_unique: bool = True,
) -> LoadReport:
    """Recompute several flight months in one pass and replace each of them."""
    months = sorted(set(months), key=str)
    if not months:
        return LoadReport(tables=table_paths(warehouse))
    month_rows = flights.where(in_months(months))
    return replace_months(rollup_fact(month_rows, carriers, airports, check_unique), month_rows if check_unique else None, warehouse, months)


def replace_months(unified: DataFrame, flights: DataFrame | None, warehouse: str, months: list[tuple[int, int]]) -> LoadReport:
    """Check the ``rollup``-tagged rows of some flight months against ``flights``, then replace these months in all three tables."""
    unified = unified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_rollups(unified, flights)
        paths = table_paths(warehouse)
        for kind in ROLLUP_KINDS:
            replace_partitions(split_rollup(unified, kind), paths[kind], ROLLUP_PARTITIONS, months)
    finally:
        unified.unpersist()
    return LoadReport(tables=paths, months=months)
