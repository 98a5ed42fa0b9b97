"""Streaming sources: landed flight files and arriving archives.

The file source normally ignores a file more than ``maxFileAge`` (7 days)
older than the newest file it has seen; a late re-delivery that keeps its
original timestamp would be skipped silently.  Monthly files are few, so the
sources here set an age that no file reaches.

A table is given by its own path and may be one Parquet file or a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from delaymart.schemas import ARCHIVE_SCHEMA, LANDED_SCHEMA

MAX_FILE_AGE = "100000d"


def _stream_path(spark: SparkSession, path: str) -> str:
    """What a stream should read for a table that is a folder or one file.

    A plain path must be a folder, below which partition columns are found; a
    file is given as a pattern that only it matches.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.getFileStatus(target).isFile():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def landed_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Landed flight rows as a stream of Parquet files arriving in the table at ``path``.

    Files are taken oldest first; ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_stream_path(spark, path))


def archive_file_stream(
    spark: SparkSession, landing_dir: str, pattern: str = "*.zip", files_per_trigger: int | None = 1
) -> DataFrame:
    """Monthly ZIP archives as they arrive in a landing folder, oldest first."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema(ARCHIVE_SCHEMA)
        .option("maxFileAge", MAX_FILE_AGE)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(landing_dir).select("path", "modificationTime", "length", "content")


def archive_listing_stream(
    spark: SparkSession, path: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Archives stored as rows of Parquet listing files (binaryFile columns), as a stream."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(_stream_path(spark, path))
