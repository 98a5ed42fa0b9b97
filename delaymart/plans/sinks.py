"""Table sinks: overwrite, append, and replace selected months.

Tables are folders of Parquet files partitioned by calendar or load period.
Every write names its own save mode and partition-overwrite mode, so the
session default (static overwrite, which would replace the whole table)
never applies by accident.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


# The folder name Spark gives to a partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _arranged(df: DataFrame, partition_by: list[str], cluster: bool) -> DataFrame:
    return df.repartition(*partition_by) if cluster else df.hint("rebalance", *partition_by)


def _writer(df: DataFrame, fmt: str, options: dict | None):
    w = df.write.format(fmt)
    if options:
        w = w.options(**options)
    return w


def overwrite_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
    cluster: bool = True,
) -> None:
    """Replace the whole table with ``df``.

    With ``cluster`` (for small results such as rollups) rows are first
    gathered by the partition columns, so each partition gets one file
    instead of one per upstream task.  Large inputs pass ``cluster=False``:
    Spark then gathers small partitions and splits large ones, so neither the
    number of files nor one task's work grows out of hand.
    """
    out = _arranged(df, partition_by, cluster) if partition_by else df
    w = _writer(out, fmt, options).mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def append_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> None:
    """Add ``df`` to the table.  Not idempotent: a rerun adds the rows again."""
    out = df.repartition(*partition_by) if partition_by else df
    w = _writer(out, fmt, options).mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    partitions: Iterable[tuple],
    fmt: str = "parquet",
    options: dict | None = None,
    cluster: bool = True,
    listed: bool = False,
) -> None:
    """Replace exactly the listed partitions of a table with the rows of ``df``.

    ``partitions`` lists the values of ``partition_by`` to replace.  Rows of
    ``df`` outside them are an error, because a dynamic overwrite would
    silently replace those partitions too.  A listed partition without rows
    in ``df`` is emptied.  Other partitions are untouched, and running the
    same replacement twice leaves the same table.

    ``cluster`` is as in :func:`overwrite_table`.  Pass ``listed`` when the rows
    are known to fall into the listed partitions, which are new: ``df`` then runs
    once instead of twice.
    """
    wanted = [tuple(p) for p in partitions]
    if not wanted:
        return
    # One small job lists the partitions the rows fall in; any outside the
    # wanted set is refused before anything is written.
    present = set(wanted) if listed else {tuple(r) for r in df.select(*partition_by).distinct().collect()}
    stray = sorted(present - set(wanted), key=str)
    if stray:
        raise ValueError(
            f"rows in partitions {stray[:5]} outside those being replaced {wanted}; "
            "refusing to overwrite other partitions"
        )
    out = _arranged(df, partition_by, cluster)
    if present:
        (
            _writer(out, fmt, options)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .save(path)
        )
    for values in wanted:
        if values in present:
            continue
        _empty_partition(df, path, partition_by, values, fmt, options)


def _empty_partition(
    df: DataFrame,
    path: str,
    partition_by: list[str],
    values: tuple,
    fmt: str,
    options: dict | None,
) -> None:
    """Overwrite one partition's folder with no rows, which clears it."""
    sub = "/".join(f"{c}={NULL_PARTITION if v is None else v}" for c, v in zip(partition_by, values))
    empty = df.drop(*partition_by).limit(0)
    _writer(empty, fmt, options).mode("overwrite").save(f"{path.rstrip('/')}/{sub}")


def read_back(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Read a stored table in the given column order.

    Partition columns come back last from a partitioned folder; selecting
    restores the declared column order.
    """
    return spark.read.format(fmt).load(path).select(*columns)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything has been written at ``path``."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def overwrite_catalog_table(
    df: DataFrame, table: str, partition_by: list[str] | None = None, fmt: str = "parquet", options: dict | None = None
) -> None:
    """Replace the warehouse table ``dataset.table`` with ``df``, in any format that Spark can write."""
    out = _arranged(df, partition_by, True) if partition_by else df
    w = _writer(out, fmt, options).mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.saveAsTable(table)
