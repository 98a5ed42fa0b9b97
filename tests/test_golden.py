"""Eight made-up flights through CSV reading, names, rollups and loads.

The expected rows were derived by hand.  The files cover a repeated row, a
NULL carrier, unmatched codes, all-NULL delays, two airports sharing a name,
descriptions with no colon, two colons and a trailing colon, the carrier
code ``NA``, an unused lookup row, an unused column and a trailing comma.
"""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from delaymart.operators.enrich import DuplicateCodeError
from delaymart.plans import loads
from delaymart.sources import archives as arch
from delaymart.sources import csv_files

AIRLINES = "Code,Description\nAA,Alpha Air\n9E,\"Echo Air, Inc.\"\nNA,North Air\nZZ,Unused Air\n"
AIRPORTS = (
    "Code,Description\n"
    '10001,"Avon, AA: Avon International"\n'
    '10002,"Brook, BB: Municipal"\n'
    '10003,"Cedar, CC: Municipal"\n'
    "10004,Unknown Point\n"
    '10005,"Dale, DD: Dale Field: North"\n'
    '10006,"Elm, EE:"\n'
)
HEADER = (
    "Year,Quarter,Month,FlightDate,Unused,Reporting_Airline,Tail_Number,Flight_Number_Reporting_Airline,"
    "OriginAirportID,DestAirportID,DepDelayMinutes,ArrDelayMinutes,\n"
)
JANUARY = HEADER + (
    "2020,1,1,2020-01-01,x,AA,N1,100,10001,10002,10.00,5.00,\n"
    "2020,1,1,2020-01-01,x,AA,N1,100,10001,10002,10.00,5.00,\n"
    "2020,1,1,2020-01-01,x,AA,N2,101,10002,10001,0.00,,\n"
    "2020,1,1,2020-01-01,x,9E,,200,10003,10005,,,\n"
    "2020,1,1,2020-01-01,x,XX,N3,300,10004,10003,7.00,9.00,\n"
    "2020,1,1,2020-01-01,x,,N4,301,99999,10006,1.00,2.00,\n"
    "2020,1,1,2020-01-31,x,NA,N5,400,10005,99999,30.00,45.00,\n"
)
APRIL = HEADER + "2020,2,4,2020-04-01,x,AA,N1,100,10001,10004,3.00,0.00,\n"

D1, D31, A1 = dt.date(2020, 1, 1), dt.date(2020, 1, 31), dt.date(2020, 4, 1)
EXPECTED = {
    "airline": {
        (D1, "Alpha Air", 3, 10.0, 20.0), (D1, "Echo Air, Inc.", 1, None, None), (D1, None, 2, 11.0, 8.0),
        (D31, "North Air", 1, 45.0, 30.0), (A1, "Alpha Air", 1, 0.0, 3.0),
    },
    "origin": {
        (D1, "Avon International", 2, 10.0, 20.0), (D1, "Municipal", 2, None, 0.0), (D1, None, 2, 11.0, 8.0),
        (D31, "Dale Field", 1, 45.0, 30.0), (A1, "Avon International", 1, 0.0, 3.0),
    },
    "dest": {
        (D1, "Municipal", 3, 19.0, 27.0), (D1, "Avon International", 1, None, 0.0), (D1, "Dale Field", 1, None, None),
        (D1, "", 1, 2.0, 1.0), (D31, None, 1, 45.0, 30.0), (A1, None, 1, 0.0, 3.0),
    },
}


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


@pytest.fixture()
def raw(scratch):
    _write(scratch, "raw/airlines.csv", AIRLINES)
    _write(scratch, "raw/airports.csv", AIRPORTS)
    _write(scratch, "raw/flights/2020/01.csv", JANUARY)
    _write(scratch, "raw/flights/2020/04.csv", APRIL)
    return scratch


def _lookups(spark, root):
    carriers = csv_files.read_lookup_csv(spark, f"{root}/raw/airlines.csv")
    airports = csv_files.read_lookup_csv(spark, f"{root}/raw/airports.csv", integer_codes=True)
    return carriers, airports


def _tables(spark, warehouse):
    got = {}
    for r in loads.read_rollups(spark, warehouse).collect():
        got.setdefault(r["rollup"], set()).add(
            (r["FlightDate"], r["name"], r["n_flights"], r["total_mins_delay_arr"], r["total_mins_delay_dep"])
        )
    return got


def test_full_rebuild_gives_the_hand_derived_rows(spark, raw):
    carriers, airports = _lookups(spark, raw)
    flights = csv_files.scan_flight_files(spark, f"{raw}/raw/flights")
    loads.rebuild(flights, carriers, airports, f"{raw}/out")
    assert _tables(spark, f"{raw}/out") == EXPECTED


def test_increment_replay_and_append(spark, raw):
    carriers, airports = _lookups(spark, raw)
    flights = csv_files.scan_flight_files(spark, f"{raw}/raw/flights")
    january = flights.where(F.col("Month") == 1)
    loads.rebuild(january, carriers, airports, f"{raw}/out")
    for _ in range(2):
        loads.load_month(flights, carriers, airports, f"{raw}/out", 2020, 4)
    assert _tables(spark, f"{raw}/out") == EXPECTED
    loads.load_month(flights, carriers, airports, f"{raw}/out", 2020, 4, mode="append")
    airline = loads.read_rollup_table(spark, f"{raw}/out", "airline").where(F.col("Month") == 4)
    assert airline.count() == 2


def test_emptied_month_is_removed(spark, raw):
    carriers, airports = _lookups(spark, raw)
    flights = csv_files.scan_flight_files(spark, f"{raw}/raw/flights")
    loads.rebuild(flights, carriers, airports, f"{raw}/out")
    _write(raw, "raw/flights/2020/04.csv", HEADER)
    flights = csv_files.scan_flight_files(spark, f"{raw}/raw/flights")
    loads.load_month(flights, carriers, airports, f"{raw}/out", 2020, 4)
    got = _tables(spark, f"{raw}/out")
    assert {k: {r for r in v if r[0] != A1} for k, v in EXPECTED.items()} == got


def test_duplicate_code_fails_unless_allowed(spark, raw):
    _write(raw, "raw/airports.csv", AIRPORTS + '10001,"Avon, AA: Avon International"\n')
    carriers, airports = _lookups(spark, raw)
    flights = csv_files.scan_flight_files(spark, f"{raw}/raw/flights")
    with pytest.raises(DuplicateCodeError):
        loads.rebuild(flights, carriers, airports, f"{raw}/out")
    unified = loads.rollup_fact(flights, carriers, airports, check_unique=False)
    totals = {r["rollup"]: r["n"] for r in unified.groupBy("rollup").agg(F.sum("n_flights").alias("n")).collect()}
    assert totals == {"airline": 12, "origin": 12, "dest": 12}
    with pytest.raises(loads.InconsistentRollupError):
        loads.check_rollups(unified, flights)


def test_reordered_columns_bind_by_name(spark, raw):
    lines = APRIL.splitlines()
    swapped = [",".join(_swap(line.split(","), 10, 11)) for line in lines]
    _write(raw, "raw/flights/2020/04.csv", "\n".join(swapped) + "\n")
    carriers, airports = _lookups(spark, raw)
    loads.rebuild(csv_files.scan_flight_files(spark, f"{raw}/raw/flights"), carriers, airports, f"{raw}/out")
    assert _tables(spark, f"{raw}/out") == EXPECTED


def _swap(items, i, j):
    items = list(items)
    items[i], items[j] = items[j], items[i]
    return items


def test_quoted_description(spark, raw):
    _write(raw, "raw/airports.csv", AIRPORTS.replace('"Avon, AA: Avon International"', '"X, Y: ""Big"" Field, North"'))
    _, airports = _lookups(spark, raw)
    from delaymart.operators.enrich import airport_dim

    names = {r["airport_id"]: r["Airport_name"] for r in airport_dim(airports).collect()}
    assert names[10001] == '"Big" Field, North'
    assert names[10004] is None and names[10006] == "" and names[10005] == "Dale Field"


def test_dirty_measure_lenient_and_strict(spark, raw):
    _write(raw, "raw/flights/2020/04.csv", APRIL.replace("3.00", "oops"))
    raw_rows = csv_files.read_flight_files(spark, f"{raw}/raw/flights/2020")
    lenient = csv_files.type_flight_rows(raw_rows).where(F.col("Month") == 4).first()
    assert lenient["DepDelayMinutes"] is None
    with pytest.raises(Exception):
        csv_files.type_flight_rows(raw_rows, lenient=False).collect()


def test_zipped_months_beside_a_readme(spark, raw):
    from delaymart.schemas import ARCHIVE_SCHEMA

    rows = []
    for month, text in ((1, JANUARY), (4, APRIL)):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr(f"ontime_2020_{month}.csv", text)
            z.writestr("readme.html", "<p>made-up readme</p>")
        rows.append((f"file:/landing/ontime_2020_{month}.zip", dt.datetime(2020, month + 1, 1), 0, buf.getvalue()))
    archives = spark.createDataFrame(rows, ARCHIVE_SCHEMA)
    flights = arch.type_rows(arch.extract_rows(archives))
    carriers, airports = _lookups(spark, raw)
    loads.rebuild(flights, carriers, airports, f"{raw}/out")
    assert _tables(spark, f"{raw}/out") == EXPECTED


def test_stale_lookup_only_affects_the_reloaded_month(spark, raw):
    carriers, airports = _lookups(spark, raw)
    flights = csv_files.scan_flight_files(spark, f"{raw}/raw/flights")
    loads.rebuild(flights, carriers, airports, f"{raw}/out")
    _write(raw, "raw/airlines.csv", AIRLINES.replace("AA,Alpha Air\n", ""))
    carriers, _ = _lookups(spark, raw)
    loads.load_month(flights, carriers, airports, f"{raw}/out", 2020, 4)
    got = _tables(spark, f"{raw}/out")["airline"]
    assert (A1, None, 1, 0.0, 3.0) in got
    assert (D1, "Alpha Air", 3, 10.0, 20.0) in got


def test_stray_row_in_a_monthly_file_is_not_misfiled(spark, raw):
    # A January flight delivered in the April file: the April increment
    # selects flights by their own month, so it neither counts the row
    # under April nor touches January.
    stray = JANUARY.splitlines()[7]
    _write(raw, "raw/flights/2020/04.csv", APRIL + stray + "\n")
    carriers, airports = _lookups(spark, raw)
    loads.rebuild(csv_files.scan_flight_files(spark, f"{raw}/raw/flights/2020/01.csv"), carriers, airports, f"{raw}/out")
    flights = csv_files.scan_flight_files(spark, f"{raw}/raw/flights")
    report = loads.load_month(flights, carriers, airports, f"{raw}/out", 2020, 4)
    assert report.months == [(2020, 4)]
    assert _tables(spark, f"{raw}/out") == EXPECTED
