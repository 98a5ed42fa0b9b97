"""The raw CSV text of monthly archives, kept under year and month.

``{folder}/load_year=Y/load_month=M/layout=L/archive=A/`` holds one archive's
lines, unchanged.  A layout is a column order: files that share one are read
by one splittable CSV scan, so a large file is read by many tasks, and columns
still bind by name.  The column names of each layout are kept in
``{folder}_layouts``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaymart.functions import parse_field
from delaymart.operators.periods import in_months
from delaymart.schemas import FLIGHT_FIELDS, LANDED_COLUMNS, LOAD_PERIOD
from delaymart.sources import archives as arch

PARTITIONS = [*LOAD_PERIOD, "layout", "archive"]
BLOCK_BYTES = 4 << 20


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each archive's CSV text in blocks of whole lines, without the last line end."""
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"], strict=True):
            with arch.open_archive(path, content.as_py()) as archive, archive.open(arch.csv_member(archive, path)) as member:
                block = 0
                while lines := member.readlines(BLOCK_BYTES):
                    text = b"".join(lines).decode("utf-8-sig" if not block else "utf-8")
                    yield pa.RecordBatch.from_pydict({"path": [path], "block": [block], "value": [text.removesuffix("\n")]})
                    block += 1


def raw_layouts(archives: DataFrame) -> DataFrame:
    """Rows (path, layout, header): the column names of each archive's CSV member and a short name for their order."""
    headers = arch.archive_headers(archives).where("header is not null")
    return headers.select("path", F.substring(F.sha1(F.to_json("header")), 1, 12).alias("layout"), "header")


def store_raw_files(archives: DataFrame, folder: str) -> None:
    """Keep the CSV text of every archive; storing an archive again replaces it.

    Fails, naming the archive, if one does not hold exactly one CSV member.
    """
    tasks = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    layouts = raw_layouts(archives).persist()
    try:
        known = layouts.select("layout", "header").distinct().coalesce(1)
        known.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("layout").parquet(f"{folder}_layouts")
        texts = archives.select("path", "content").repartition(tasks, "path").mapInArrow(_blocks, "path string, block long, value string")
        named = arch.with_period(texts.join(layouts.select("path", "layout"), "path")).withColumn("archive", F.concat(F.lit("a"), F.sha1("path")))
        # Sorted by folder and block, so that each archive is one file in its own order.
        ordered = named.repartition(tasks, *PARTITIONS).sortWithinPartitions(*PARTITIONS, "block")
        (
            ordered.select(*PARTITIONS, "value").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).text(folder)
        )
    finally:
        layouts.unpersist()


def read_raw_flights(spark: SparkSession, folder: str, months: list[tuple[int, int]] | None = None) -> DataFrame:
    """The kept files as typed flight rows ready to land; ``months`` narrows the load periods.

    Numbers and dates that are empty or malformed become NULL.  ``landed_at``
    is the time at which a file was stored.  A field holds no line break.
    """
    out = None
    for row in spark.read.parquet(f"{folder}_layouts").collect():  # one per column order
        columns = [name or f"_unnamed{i}" for i, name in enumerate(row["header"])]
        schema = ", ".join(f"`{c}` string" for c in [*columns, "load_year", "load_month", "archive"])
        lines = (
            spark.read.schema(schema).option("header", True).option("escape", '"').option("basePath", folder)
            .csv(f"{folder}/load_year=*/load_month=*/layout={row['layout']}")
        )
        period = [F.col(c).cast("int").alias(c) for c in LOAD_PERIOD]
        typed = [(parse_field(F.col(n), t) if n in columns else F.lit(None).cast(t)).alias(n) for n, t in FLIGHT_FIELDS]
        rows = lines.select(*typed, *period, F.col("_metadata.file_modification_time").alias("landed_at")).select(*LANDED_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out if months is None else out.where(in_months(months, *LOAD_PERIOD))
