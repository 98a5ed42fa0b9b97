"""Monthly ZIP archives: list members, read headers, extract CSV rows.

An archive row is what Spark's ``binaryFile`` source gives for a file
(path, modificationTime, length, content).  Spark cannot unzip, so the
per-archive step runs as an Arrow-batched ``mapInArrow`` task: it opens the
one ``.csv`` member and streams it through Arrow's CSV reader in blocks,
never holding the decompressed text whole.  Fields are bound by header
name, so a delivery with reordered columns yields the same values per
name.  Everything after that (typing, period extraction, counting) is
built-in Spark expressions.

Archives are dealt to tasks by path, however the listing is stored, so
extraction runs in parallel across archives.  One
archive cannot be split before decompression (a deflate stream is read in
order), but a binary file row holds at most 2 GB, which bounds the work of
any one extraction task; a delivery of many rows arrives as many archives.
"""

from __future__ import annotations

import contextlib
import csv
import io
import zipfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaymart.functions import archive_period, is_bad_field, parse_field
from delaymart.schemas import FLIGHT_COLUMNS, FLIGHT_FIELDS, LANDED_COLUMNS

CSV_SUFFIX = ".csv"
READ_BLOCK_BYTES = 4 * 1024 * 1024


class ArchiveError(ValueError):
    """An archive does not hold exactly one CSV member."""


@contextlib.contextmanager
def open_archive(path: str, content: bytes):
    """Open a ZIP archive held in memory; a corrupt one fails naming its path."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile as err:
        raise ArchiveError(f"archive {path} is not a readable ZIP file: {err}") from None
    with archive:
        yield archive


def csv_member(archive: zipfile.ZipFile, path: str) -> str:
    """The one member whose name ends in ``.csv`` (case-sensitive)."""
    names = [n for n in archive.namelist() if n.endswith(CSV_SUFFIX)]
    if len(names) != 1:
        raise ArchiveError(f"archive {path} must hold exactly one {CSV_SUFFIX} member, found {names}")
    return names[0]


def _archives_of(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """(path, content) of each archive in a batch, one archive in memory at a time."""
    paths, contents = batch.column("path"), batch.column("content")
    for i in range(batch.num_rows):
        yield paths[i].as_py(), contents[i].as_py()


# --------------------------------------------------------------- members

MEMBERS_SCHEMA = "path string, member string, is_csv boolean, size bigint"


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {"path": [], "member": [], "is_csv": [], "size": []}
        for path, content in _archives_of(batch):
            with open_archive(path, content) as z:
                infos = z.infolist()
            if not infos:
                infos = [None]
            for info in infos:
                out["path"].append(path)
                out["member"].append(None if info is None else info.filename)
                out["is_csv"].append(False if info is None else info.filename.endswith(CSV_SUFFIX))
                out["size"].append(None if info is None else info.file_size)
        yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
            ("path", pa.string()), ("member", pa.string()), ("is_csv", pa.bool_()), ("size", pa.int64()),
        ]))


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of every archive: name, CSV flag, uncompressed size.

    An archive without members still gives one row, with a NULL member.
    """
    return archives.select("path", "content").mapInArrow(_members, MEMBERS_SCHEMA)


# --------------------------------------------------------------- headers

HEADERS_SCHEMA = "path string, header array<string>"


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths, headers = [], []
        for path, content in _archives_of(batch):
            header = None
            with open_archive(path, content) as z:
                names = [n for n in z.namelist() if n.endswith(CSV_SUFFIX)]
                if len(names) == 1:
                    with z.open(names[0]) as member:
                        first = member.readline().decode("utf-8-sig").rstrip("\r\n")
                    header = next(csv.reader([first])) if first else []
            paths.append(path)
            headers.append(header)
        yield pa.RecordBatch.from_pydict(
            {"path": paths, "header": headers},
            schema=pa.schema([("path", pa.string()), ("header", pa.list_(pa.string()))]),
        )


def archive_headers(archives: DataFrame) -> DataFrame:
    """The CSV member's header of every archive, in file order, quotes removed.

    An archive without exactly one CSV member is listed with a NULL header,
    so the report shows it instead of failing; landing it fails.
    """
    return archives.select("path", "content").mapInArrow(_headers, HEADERS_SCHEMA)


# -------------------------------------------------------------- extraction

RAW_SCHEMA = (
    "path string, modificationTime timestamp, line_number bigint, "
    + ", ".join(f"`{c}` string" for c in FLIGHT_COLUMNS)
)


def _raw_arrow_schema() -> pa.Schema:
    return pa.schema(
        [("path", pa.string()), ("modificationTime", pa.timestamp("us", tz="UTC")), ("line_number", pa.int64())]
        + [(c, pa.string()) for c in FLIGHT_COLUMNS]
    )


@contextlib.contextmanager
def _open_csv_bytes(path: str, content: bytes):
    """The CSV text of a file: its one CSV member for a ``.zip``, else the file itself."""
    if path.lower().endswith(".zip"):
        with open_archive(path, content) as z:
            with z.open(csv_member(z, path)) as member:
                yield member
    else:
        yield io.BytesIO(content)


def _csv_blocks(path: str, member, read, convert) -> Iterator[pa.RecordBatch]:
    """A CSV member's blocks of rows; an error names the archive, wherever in the file it is."""
    import pyarrow.csv as pacsv

    try:
        for block in pacsv.open_csv(member, read_options=read, convert_options=convert):
            if block.num_rows:
                yield block
    except pa.ArrowInvalid as err:
        raise ArchiveError(f"archive {path}: CSV member cannot be read: {err}") from None


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import pyarrow.csv as pacsv

    schema = _raw_arrow_schema()
    convert = pacsv.ConvertOptions(
        column_types={c: pa.string() for c in FLIGHT_COLUMNS},
        include_columns=FLIGHT_COLUMNS,
        include_missing_columns=True,
        strings_can_be_null=True,
        quoted_strings_can_be_null=False,
        null_values=[""],
    )
    read = pacsv.ReadOptions(block_size=READ_BLOCK_BYTES)
    for batch in batches:
        times = batch.column("modificationTime").cast(pa.timestamp("us", tz="UTC"))
        for i, (path, content) in enumerate(_archives_of(batch)):
            stamp = times[i]
            line = 0
            with _open_csv_bytes(path, content) as member:
                for block in _csv_blocks(path, member, read, convert):
                    n = block.num_rows
                    columns = [
                        pa.repeat(pa.scalar(path, pa.string()), n),
                        pa.repeat(stamp, n),
                        pa.array(np.arange(line + 1, line + n + 1)),
                    ] + [block.column(c) for c in FLIGHT_COLUMNS]
                    line += n
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)


def extract_rows(archives: DataFrame) -> DataFrame:
    """Data lines of every archive's CSV member as text fields bound by name.

    Rows of ``binaryFile`` form that are plain CSV files (paths not ending in
    ``.zip``) are read the same way, so landed monthly CSV files also bind
    their columns by header name.

    One row per data line (header excluded), numbered from 1 within the
    member.  Quotes are removed and doubled quotes undone; an empty unquoted
    field is NULL and a quoted empty field is ``''``.  The unnamed trailing
    column is dropped, as are any columns not in the flight schema.
    Raises :class:`ArchiveError`, naming the archive, when it has zero or
    several CSV members.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = archives.select("path", "modificationTime", "content").repartition(tasks, "path")
    return dealt.mapInArrow(_extract, RAW_SCHEMA)


def with_period(df: DataFrame, path_column: str = "path") -> DataFrame:
    """Add the archive's load period (load_year, load_month) from its path."""
    year, month = archive_period(path_column)
    return df.withColumn("load_year", year).withColumn("load_month", month)


def type_rows(raw: DataFrame, *keep: str) -> DataFrame:
    """Typed flight rows ready to land, from extracted text rows, and the ``keep`` columns as they are.

    Numbers and dates that are empty or malformed become NULL; text is kept
    as read.  The load period comes from the archive's path and
    ``landed_at`` is the archive's modification time.
    """
    year, month = archive_period("path")
    typed = [parse_field(F.col(name), dtype).alias(name) for name, dtype in FLIGHT_FIELDS]
    return raw.select(
        *typed,
        year.alias("load_year"),
        month.alias("load_month"),
        F.col("modificationTime").alias("landed_at"),
        *keep,
    ).select(*LANDED_COLUMNS, *keep)


def dirty_fields(raw: DataFrame) -> DataFrame:
    """Per archive and typed column, the count of non-empty fields that do not parse.

    Counted per archive first (one small row per archive), then unpivoted;
    columns without a bad field give no row.
    """
    typed_cols = [(n, t) for n, t in FLIGHT_FIELDS if not isinstance(t, T.StringType)]
    counts = raw.groupBy("path").agg(
        *[F.count_if(is_bad_field(F.col(n), t)).alias(n) for n, t in typed_cols]
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), F.col(n).alias("n_bad")) for n, _ in typed_cols])
    return counts.select("path", F.inline(pairs)).where(F.col("n_bad") > 0)


def _ship_with_tasks() -> None:
    # The task functions above run in executor Python workers.  Pickling this
    # module by value makes them runnable where the package is not installed;
    # clusters that ship it with --py-files work either way.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
