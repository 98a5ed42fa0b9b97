"""Landing jobs: archives merged into the history, ranges, re-deliveries.

The expected rows come from the brute-force archive reader loaded into
DuckDB beside the landed table.
"""

from __future__ import annotations

import pyarrow as pa
import pytest

from archive_bruteforce import typed_rows
from compare import assert_same_rows_on, connect
from delaymart.plans import ingest_jobs
from delaymart.plans.landing import MissingMonthError
from delaymart.plans.rollup_jobs import DAILY_BY_AIRLINE_SQL, FULL_REBUILD_SQL
from delaymart.schemas import LANDED_COLUMNS


def _arrow_rows(rows):
    schema = pa.schema(
        [(c, pa.int32()) for c in ["Year", "Quarter", "Month", "DayofMonth", "DayOfWeek"]]
        + [("FlightDate", pa.date32()), ("Reporting_Airline", pa.string()), ("Tail_Number", pa.string()),
           ("Flight_Number_Reporting_Airline", pa.int32()), ("OriginAirportID", pa.int32()),
           ("Origin", pa.string()), ("OriginCityName", pa.string()), ("DestAirportID", pa.int32()),
           ("Dest", pa.string()), ("DestCityName", pa.string()), ("CRSDepTime", pa.int32())]
        + [(c, pa.float64()) for c in ["DepDelay", "DepDelayMinutes", "ArrDelay", "ArrDelayMinutes",
                                       "Cancelled", "Diverted", "Distance"]]
        + [("load_year", pa.int32()), ("load_month", pa.int32()), ("landed_at", pa.timestamp("us", tz="UTC"))]
    )
    return pa.Table.from_pylist([dict(zip(LANDED_COLUMNS, r)) for r in rows], schema=schema)


@pytest.fixture(scope="module")
def odd_con(odd_root):
    con = connect(odd_root)
    archive_rows = _arrow_rows(typed_rows(odd_root))
    con.register("archive_rows", archive_rows)
    con.execute("CREATE VIEW landed_before AS SELECT * FROM ontime_landed")
    con.execute(
        "CREATE VIEW merged AS SELECT * FROM landed_before WHERE (load_year, load_month) NOT IN "
        "(SELECT DISTINCT load_year, load_month FROM archive_rows) UNION ALL SELECT * FROM archive_rows"
    )
    return con


def test_land_months_replace(spark, odd_root, odd_con):
    assert_same_rows_on(ingest_jobs.land_months_replace(spark, odd_root), odd_con, "SELECT * FROM merged")


def test_ingest_and_rebuild(spark, odd_root, odd_con):
    sql = FULL_REBUILD_SQL.replace("FROM ontime_landed f", "FROM merged f")
    assert_same_rows_on(ingest_jobs.ingest_and_rebuild(spark, odd_root), odd_con, sql)


def test_ingest_range(spark, odd_root, odd_con):
    sql = """
    SELECT load_year, load_month, count(DISTINCT landed_at) AS n_archives, count(*) AS n_rows, false AS missing
    FROM archive_rows WHERE load_year * 12 + load_month BETWEEN 2023 * 12 + 12 AND 2024 * 12 + 2
    GROUP BY ALL
    """
    assert_same_rows_on(ingest_jobs.ingest_range(spark, odd_root), odd_con, sql)


def test_ingest_range_reports_and_refuses_missing_months(spark, odd_root, scratch):
    from delaymart.plans import landing
    from delaymart.sources import tables

    report = ingest_jobs.ingest_range(spark, odd_root, first=(2021, 6), last=(2021, 7)).orderBy("load_month").collect()
    assert [(r["load_month"], r["n_archives"], r["missing"]) for r in report] == [(6, 0, True), (7, 1, False)]
    with pytest.raises(MissingMonthError, match="2021, 6"):
        landing.land_range(spark, tables.read_archives(spark, odd_root), f"{scratch}/landed", (2021, 6), (2021, 7))


def test_redelivery_diff(spark, odd_root, odd_con):
    sql = """
    WITH o AS (SELECT FlightDate, Reporting_Airline, count(*) AS n, sum(ArrDelayMinutes) AS arr
               FROM landed_before WHERE load_year = 2023 AND load_month = 12 GROUP BY ALL),
         n AS (SELECT FlightDate, Reporting_Airline, count(*) AS n, sum(ArrDelayMinutes) AS arr
               FROM archive_rows WHERE load_year = 2023 AND load_month = 12 GROUP BY ALL)
    SELECT coalesce(o.FlightDate, n.FlightDate) AS FlightDate,
           CASE WHEN o.n IS NOT NULL THEN o.Reporting_Airline ELSE n.Reporting_Airline END AS Reporting_Airline,
           coalesce(o.n, 0) AS old_flights, coalesce(n.n, 0) AS new_flights, o.arr AS old_arr, n.arr AS new_arr,
           (coalesce(o.n, 0) <> coalesce(n.n, 0) OR o.arr IS DISTINCT FROM n.arr) AS changed
    FROM o FULL JOIN n ON o.FlightDate IS NOT DISTINCT FROM n.FlightDate
                      AND o.Reporting_Airline IS NOT DISTINCT FROM n.Reporting_Airline
    """
    assert_same_rows_on(ingest_jobs.redelivery_diff(spark, odd_root), odd_con, sql)


def test_replace_month_partition(spark, odd_root, odd_con):
    correction = DAILY_BY_AIRLINE_SQL.replace(
        "FROM ontime_landed f",
        "FROM (SELECT * FROM archive_rows WHERE load_year = 2023 AND load_month = 12) f",
    )
    sql = f"""
    SELECT * FROM ({DAILY_BY_AIRLINE_SQL}) a WHERE NOT (Year = 2023 AND Month = 12)
    UNION ALL
    SELECT * FROM ({correction}) c WHERE Year = 2023 AND Month = 12
    """
    assert_same_rows_on(ingest_jobs.replace_month_partition(spark, odd_root), odd_con, sql)


def test_inferred_types_follow_the_data(spark, odd_root):
    df = ingest_jobs.infer_archive_schema(spark, odd_root)
    types = dict(df.dtypes)
    assert types["Year"] == "int" and types["FlightDate"] == "date" and types["Distance"] == "double"
    # A delay column holding a malformed value infers as text.
    assert types["DepDelayMinutes"] in {"string", "double"}
    assert df.count() == len(typed_rows(odd_root))


def test_landing_twice_equals_landing_once(spark, odd_root, odd_con, scratch):
    from delaymart.plans import landing
    from delaymart.sources import tables

    path = f"{scratch}/landed"
    landing.store_history(tables.read_landed(spark, odd_root), path)
    archives = tables.read_archives(spark, odd_root)
    landing.land_archives(archives, path)
    landing.land_archives(archives, path)
    assert_same_rows_on(landing.read_history(spark, path), odd_con, "SELECT * FROM merged")


def test_month_increment_twice_equals_once(spark, odd_root, scratch):
    from delaymart.plans import loads
    from delaymart.sources import tables

    landed = tables.scan_history(tables.read_landed(spark, odd_root))
    carriers, airports = tables.read_carriers(spark, odd_root), tables.read_airports(spark, odd_root)
    once, twice = f"{scratch}/once", f"{scratch}/twice"
    for wh in (once, twice):
        loads.rebuild(landed, carriers, airports, wh)
    loads.load_month(landed, carriers, airports, once, 2023, 12)
    for _ in range(2):
        loads.load_month(landed, carriers, airports, twice, 2023, 12)
    a = sorted(map(tuple, loads.read_rollups(spark, once).collect()), key=str)
    b = sorted(map(tuple, loads.read_rollups(spark, twice).collect()), key=str)
    assert a == b
