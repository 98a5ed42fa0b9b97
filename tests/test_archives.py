"""Archive inspection, extraction and typing against a brute-force reader."""

from __future__ import annotations

import io
import zipfile
from collections import Counter

import pytest

from archive_bruteforce import archives, dirty_counts, header_and_records, raw_rows, typed_rows
from compare import _norm
from delaymart.plans import ingest_jobs
from delaymart.schemas import ARCHIVE_SCHEMA, STANDARD_HEADER
from delaymart.sources import archives as arch


def _multiset(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_extract_matches_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = ingest_jobs.extract_archives(spark, root).collect()
    assert _multiset(got) == _multiset(raw_rows(root))


@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_typed_rows_match_brute_force(spark, request, which):
    root = request.getfixturevalue(which)
    got = ingest_jobs.ingest_archives(spark, root).collect()
    assert _multiset(got) == _multiset(typed_rows(root))


def test_dirty_report_matches_brute_force(spark, odd_root):
    got = {(r["path"], r["column"]): r["n_bad"] for r in ingest_jobs.dirty_field_report(spark, odd_root).collect()}
    assert got == dirty_counts(odd_root)
    assert got, "the odd tables carry malformed delay fields"


def test_header_report(spark, small_root):
    got = {r["path"]: (list(r["header"]), r["standard"]) for r in ingest_jobs.header_order_report(spark, small_root).collect()}
    for a in archives(small_root):
        header, _ = header_and_records(a["content"])
        assert got[a["path"]] == (header, header == STANDARD_HEADER)
    assert any(not std for _, std in got.values()), "one delivery reorders its columns"


def test_members(spark, small_root):
    got = sorted(tuple(r) for r in ingest_jobs.archive_members(spark, small_root).collect())
    want = []
    for a in archives(small_root):
        with zipfile.ZipFile(io.BytesIO(a["content"])) as z:
            for info in z.infolist():
                want.append((a["path"], info.filename, info.filename.endswith(".csv"), info.file_size))
    assert got == sorted(want)


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def test_csv_member_count_is_enforced(spark):
    import datetime as dt

    # Made-up archives: one without a CSV member, one with two.
    rows = [
        ("file:/x/ontime_2020_1.zip", dt.datetime(2020, 2, 1), 0, _zip({"readme.html": b"<p>"})),
        ("file:/x/ontime_2020_2.zip", dt.datetime(2020, 3, 1), 0, _zip({"a.csv": b"Year,\n", "b.csv": b"Year,\n"})),
    ]
    # Made-up bytes that are not a ZIP archive at all, and a ZIP whose CSV
    # member is empty (not even a header line).
    rows.append(("file:/x/ontime_2020_3.zip", dt.datetime(2020, 4, 1), 0, b"not a zip"))
    rows.append(("file:/x/ontime_2020_4.zip", dt.datetime(2020, 5, 1), 0, _zip({"m.csv": b""})))
    for row in rows:
        df = spark.createDataFrame([row], ARCHIVE_SCHEMA)
        with pytest.raises(Exception, match=row[0].split("/")[-1]):
            arch.extract_rows(df).collect()
    headers = arch.archive_headers(spark.createDataFrame(rows[:2], ARCHIVE_SCHEMA)).collect()
    assert [r["header"] for r in headers] == [None, None]


def test_byte_order_mark_and_crlf(spark):
    import datetime as dt

    # Made-up member written with a byte order mark and CRLF line ends.
    text = '\ufeff"Year","Tail_Number",""\r\n"2020","N1",\r\n'.encode("utf-8")
    df = spark.createDataFrame(
        [("file:/x/ontime_2020_1.zip", dt.datetime(2020, 2, 1), 0, _zip({"m.csv": text}))], ARCHIVE_SCHEMA
    )
    rows = arch.extract_rows(df).collect()
    assert [(r["Year"], r["Tail_Number"]) for r in rows] == [("2020", "N1")]
    assert arch.archive_headers(df).first()["header"] == ["Year", "Tail_Number", ""]


def test_quoting_and_null_rules(spark):
    import datetime as dt

    # Made-up member: quoted comma, doubled quotes, quoted empty, unquoted
    # empty, a bad number, and columns in a non-standard order.
    text = (
        '"Tail_Number","DepDelayMinutes","OriginCityName","Year",""\n'
        '"N1","12.00","Avon, AA","2020",\n'
        '"","oops","Say ""hi""",,\n'
    ).encode()
    df = spark.createDataFrame(
        [("file:/x/ontime_2020_1.zip", dt.datetime(2020, 2, 1), 0, _zip({"m.csv": text, "readme.html": b""}))],
        ARCHIVE_SCHEMA,
    )
    raw = arch.extract_rows(df).orderBy("line_number").collect()
    assert [r["Tail_Number"] for r in raw] == ["N1", ""]
    assert [r["OriginCityName"] for r in raw] == ["Avon, AA", 'Say "hi"']
    assert [r["Year"] for r in raw] == ["2020", None]
    assert raw[0]["Month"] is None
    typed = arch.type_rows(arch.extract_rows(df)).orderBy("Tail_Number").collect()
    assert [r["DepDelayMinutes"] for r in typed] == [None, 12.0]
    assert {(r["load_year"], r["load_month"]) for r in typed} == {(2020, 1)}
