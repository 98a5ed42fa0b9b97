"""Lookup history and dated rollups against plain loops over the delivered files."""

import csv
import datetime as dt
import io
from collections import defaultdict

import pytest

from delaymart.operators.enrich import DuplicateCodeError
from delaymart.plans import lookup_history as history
from delaymart.sources.lookup_files import read_lookup_listing

LISTING = "path string, modificationTime timestamp, length long, content binary"


def airport_name(description):
    parts = description.split(":")
    return parts[1].strip(" ") if len(parts) > 1 else None


def plain_history(files):
    rows = []
    for kind, end in (("carrier", "airlines.csv"), ("airport", "airports.csv")):
        own = sorted((f.modificationTime, f.path, bytes(f.content)) for f in files if f.path.endswith(end))
        for i, (start, path, content) in enumerate(own):
            stop = own[i + 1][0] if i + 1 < len(own) else None
            for line in list(csv.reader(io.StringIO(content.decode(), newline="")))[1:]:
                rows.append((kind, path, start, stop, *line, line[1] if kind == "carrier" else airport_name(line[1])))
    return rows


def key(row):
    return tuple(map(str, row))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_history_matches_the_files(spark, which, request, scratch):
    root = request.getfixturevalue(which)
    listing = read_lookup_listing(spark, root)
    want = sorted(plain_history(listing.collect()), key=key)
    assert sorted(map(tuple, history.lookup_history(spark, root, scratch).collect()), key=key) == want
    assert history.extend_history(listing, scratch) == 0
    assert history.read_history(spark, scratch).count() == len(want)


def made_up_file(path, day, *lines):
    text = "".join(f'"{c}","{d}"\n' for c, d in [("Code", "Description"), *lines])
    return (path, dt.datetime(2024, 1, day), len(text), text.encode())


def test_a_repeated_code_stops_before_writing_and_late_refreshes_fit_in(spark, scratch):
    first, last = made_up_file("a/airlines.csv", 1, ("AA", "Old")), made_up_file("c/airlines.csv", 9, ("AA", "New"))
    history.extend_history(spark.createDataFrame([first, last], LISTING), scratch)
    bad = made_up_file("d/airlines.csv", 10, ("AA", "x"), ("AA", "y"))
    with pytest.raises(DuplicateCodeError):
        history.extend_history(spark.createDataFrame([bad], LISTING), scratch)
    between = made_up_file("b/airlines.csv", 5)  # withdraws every code
    assert history.extend_history(spark.createDataFrame([first, between], LISTING), scratch) == 1
    rows = {(r.path, r.valid_to and r.valid_to.day) for r in history.read_history(spark, scratch).collect()}
    assert rows == {("a/airlines.csv", 5), ("c/airlines.csv", None)}


def plain_rollups(flights, files):
    names = defaultdict(dict)
    for kind, path, start, _, code, _, name in plain_history(files):
        names[kind, path][code] = name
    starts = {k: sorted((f.modificationTime, f.path) for f in files if f.path.endswith(e)) for k, e in (("carrier", "airlines.csv"), ("airport", "airports.csv"))}
    groups = defaultdict(list)
    for f in flights:
        for role, (kind, column) in history.FLIGHT_KEYS.items():
            before = [path for at, path in starts[kind] if at <= f.landed_at]
            name = names[kind, before[-1]].get(str(f[column])) if before and f[column] is not None else None
            groups[role, f.FlightDate, f.Year, f.Month, f.Quarter, name].append((f.ArrDelayMinutes, f.DepDelayMinutes))
    total = lambda xs: sum(xs) if (xs := [x for x in xs if x is not None]) else None
    return {k: (len(v), total([a for a, _ in v]), total([d for _, d in v])) for k, v in groups.items()}


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_dated_rollups_match_a_plain_loop(spark, which, request):
    root = request.getfixturevalue(which)
    files = read_lookup_listing(spark, root).collect()
    flights = spark.read.parquet(f"{root}/ontime_landed.parquet").collect()
    found = {tuple(r)[:6]: tuple(r)[6:] for r in history.rebuild_with_dated_lookups(spark, root).collect()}
    assert found == plain_rollups(flights, files)
    assert len({k[5] for k in found}) > 10
