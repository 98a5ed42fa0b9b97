"""Delivered lookup files: each is one refresh of a whole code lookup.

Files come as a listing with the ``binaryFile`` columns.  Their rows are read
in tasks, a file at a time; a lookup file holds one line per code.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.functions import airport_name
from delaymart.sources.tables import read_table

LOOKUP_FILES = {"carrier": "airlines.csv", "airport": "airports.csv"}
LINES_SCHEMA = "path string, code string, description string"


class LookupFileError(ValueError):
    """A lookup file cannot be read as Code and Description."""


def read_lookup_listing(spark: SparkSession, root: str, name: str = "lookup_files") -> DataFrame:
    """Delivered lookup files as a listing: path, modificationTime, length, content."""
    return read_table(spark, root, name).select("path", "modificationTime", "length", "content")


def lookup_kind(path: str = "path") -> F.Column:
    """'carrier' or 'airport' by the end of a file's path; NULL for other files."""
    kind = F.lit(None).cast("string")
    for name, file in LOOKUP_FILES.items():
        kind = F.when(F.endswith(F.col(path), F.lit(file)), F.lit(name)).otherwise(kind)
    return kind


def refreshes(files: DataFrame) -> DataFrame:
    """Rows (lookup, path, valid_from) of the lookup files, without reading them."""
    listed = files.select(lookup_kind().alias("lookup"), "path", F.col("modificationTime").alias("valid_from"))
    return listed.where("lookup is not null").dropDuplicates(["path"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            rows = csv.reader(io.StringIO((content.as_py() or b"").decode("utf-8-sig"), newline=""), strict=True)
            try:
                header = next(rows, ["Code", "Description"])
                code, description = header.index("Code"), header.index("Description")
                found = [(path, r[code], r[description]) for r in rows if r]
            except (ValueError, IndexError, csv.Error) as err:
                raise LookupFileError(f"lookup file {path}, line {rows.line_num}: {err}") from None
            columns = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in columns], ["path", "code", "description"])


def lookup_lines(files: DataFrame) -> DataFrame:
    """Rows (lookup, path, code, description, name), one per data line of the lookup files.

    Text is kept as read: nothing is trimmed and ``NA`` is a code.  A carrier's
    name is its description, an airport's the piece after the first colon.
    """
    lookups = files.where(lookup_kind().isNotNull()).dropDuplicates(["path"]).select("path", "content")
    name = F.when(F.col("lookup") == "carrier", F.col("description")).otherwise(airport_name("description"))
    return (
        lookups.mapInArrow(_lines, LINES_SCHEMA)
        .withColumn("lookup", lookup_kind())
        .select("lookup", "path", "code", "description", name.alias("name"))
    )


def newest_lookups(files: DataFrame) -> DataFrame:
    """The listing rows of the newest refresh of each lookup (of equal times, the greatest path)."""
    newest = refreshes(files).groupBy("lookup").agg(F.max(F.struct("valid_from", "path"))["path"].alias("path"))
    return files.join(F.broadcast(newest.select("path")), "path", "left_semi").select(files.columns)
