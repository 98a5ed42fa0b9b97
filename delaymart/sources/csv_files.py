"""Raw CSV sources: monthly flight files and the two code lookups.

One CSV scan over all monthly files would take one header for all of them and
silently misread a file whose columns are in another order.  So files are
grouped by their header line, and each group gets a scan of its own, which
splits large files over tasks.
Lookups are two-column files read with Spark's CSV reader, with ``"`` as the
escape character so a quoted field holding both ``""`` and a comma parses.
"""

from __future__ import annotations

import csv
from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.functions.expressions import parse_field
from delaymart.schemas import FLIGHT_FIELDS, ROLLUP_INPUT_COLUMNS

# Landed monthly files are named ``{year}/{month:02d}.csv`` under the root.
CSV_PERIOD_PATTERN = r"/([0-9]{4})/([0-9]{1,2})\.csv$"


def read_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names in a CSV file's first line, read without the rest of the file."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(target)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([(line or "").removeprefix("\ufeff")]), ()))


def read_flight_files(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """Text rows of every monthly CSV file under ``path``, bound by header name.

    An empty field is NULL and a quoted empty one is ``''``.  A flight column that
    a file lacks is NULL; other columns are dropped.  A field holds no line break.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(path)
    layouts = defaultdict(list)
    for row in files.select("path").collect():  # one per month
        layouts[read_header(spark, row["path"])].append(row["path"])
    names = [name for name, _ in FLIGHT_FIELDS]
    nothing = spark.createDataFrame([], ", ".join(["path string", "modificationTime timestamp", *(f"{n} string" for n in names)]))
    groups = []
    for header, paths in layouts.items():
        columns = [n if n in names and n not in header[:i] else f"_other{i}" for i, n in enumerate(header)]
        if not columns:
            continue  # an empty file
        lines = spark.read.schema(", ".join(f"{c} string" for c in columns)).option("header", True).option("escape", '"').csv(paths)
        groups.append(lines.select(
            F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modificationTime"),
            *[(F.col(n) if n in columns else F.lit(None).cast("string")).alias(n) for n in names],
        ))
    return reduce(DataFrame.unionByName, groups) if groups else nothing


def type_flight_rows(raw: DataFrame, lenient: bool = True) -> DataFrame:
    """Flight text rows typed with the fixed schema, plus the file's load period.

    Lenient mode turns malformed numbers into NULL; strict mode raises on
    the first one, as a typed cast under ANSI mode does.
    """
    cols = []
    for name, dtype in FLIGHT_FIELDS:
        text = F.col(name)
        typed = parse_field(text, dtype) if lenient else text.cast(dtype)
        cols.append(typed.alias(name))
    year = F.regexp_extract("path", CSV_PERIOD_PATTERN, 1)
    month = F.regexp_extract("path", CSV_PERIOD_PATTERN, 2)
    return raw.select(
        *cols,
        F.when(year != "", year.cast("int")).alias("load_year"),
        F.when(month != "", month.cast("int")).alias("load_month"),
        F.col("modificationTime").alias("landed_at"),
    )


def scan_flight_files(spark: SparkSession, path: str, lenient: bool = True) -> DataFrame:
    """Every monthly CSV file under ``path`` as typed flight rows (the eleven rollup columns)."""
    return type_flight_rows(read_flight_files(spark, path), lenient).select(*ROLLUP_INPUT_COLUMNS)


def read_lookup_csv(spark: SparkSession, path: str, integer_codes: bool = False) -> DataFrame:
    """A ``Code,Description`` lookup file with a header row."""
    df = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .schema("Code STRING, Description STRING")
        .csv(path)
    )
    if integer_codes:
        df = df.select(F.col("Code").cast("int").alias("Code"), "Description")
    return df
