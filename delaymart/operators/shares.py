"""Deal rows so that a task's share does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_IN_A_TASK = 500_000


def dealt(df: DataFrame, *columns: str) -> DataFrame:
    """The same rows, dealt by the given columns to tasks of about ROWS_IN_A_TASK rows.

    Rows are counted first, which Parquet files answer from their footers
    unless a filter is set.  Small tables keep the session's number of
    shuffle partitions.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, -(-df.count() // ROWS_IN_A_TASK)), *columns)
