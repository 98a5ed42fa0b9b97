"""Brute-force reading of the archive listing with the standard library only.

Used to check the Spark extraction: every archive is unzipped whole and its
CSV member parsed with :mod:`csv`, where an unquoted empty field reads as
None and a quoted one as ''.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile

import pyarrow.parquet as pq

from delaymart.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS

DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
INTEGER = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
PERIOD = re.compile(r"_([0-9]{4})_([0-9]{1,2})\.zip$")


def archives(root: str) -> list[dict]:
    return pq.read_table(f"{root}/ontime_archives.parquet").to_pylist()


def member_text(content: bytes) -> str:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = [n for n in z.namelist() if n.endswith(".csv")]
        assert len(names) == 1
        return z.read(names[0]).decode("utf-8")


def header_and_records(content: bytes) -> tuple[list[str], list[list]]:
    reader = csv.reader(io.StringIO(member_text(content)), quoting=csv.QUOTE_NOTNULL)
    rows = list(reader)
    return rows[0], rows[1:]


def raw_rows(root: str) -> list[tuple]:
    out = []
    for a in archives(root):
        header, records = header_and_records(a["content"])
        for i, rec in enumerate(records, 1):
            d = dict(zip(header, rec))
            out.append((a["path"], i, *[d.get(c) for c in FLIGHT_COLUMNS]))
    return out


def typed_value(text, dtype_name: str):
    if text is None:
        return None
    if dtype_name == "double":
        return float(text) if DECIMAL.fullmatch(text) else None
    if dtype_name == "int":
        return int(text) if INTEGER.fullmatch(text) and -(2**31) <= int(text) < 2**31 else None
    if dtype_name == "date":
        if not DATE.fullmatch(text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return text


def typed_rows(root: str) -> list[tuple]:
    kinds = [t.simpleString() for _, t in FLIGHT_FIELDS]
    out = []
    for a in archives(root):
        m = PERIOD.search(a["path"])
        period = (int(m.group(1)), int(m.group(2)))
        header, records = header_and_records(a["content"])
        for rec in records:
            d = dict(zip(header, rec))
            values = [typed_value(d.get(c), k) for c, k in zip(FLIGHT_COLUMNS, kinds)]
            out.append((*values, *period, a["modificationTime"]))
    return out


def dirty_counts(root: str) -> dict[tuple[str, str], int]:
    kinds = {c: t.simpleString() for c, t in FLIGHT_FIELDS}
    counts: dict[tuple[str, str], int] = {}
    for a in archives(root):
        header, records = header_and_records(a["content"])
        for rec in records:
            for name, text in zip(header, rec):
                if name not in kinds or kinds[name] == "string" or not text:
                    continue
                if typed_value(text, kinds[name]) is None:
                    counts[(a["path"], name)] = counts.get((a["path"], name), 0) + 1
    return counts
