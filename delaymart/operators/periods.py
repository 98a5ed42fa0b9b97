"""Month ranges as small generated tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def period_range(spark, first: tuple[int, int], last: tuple[int, int]) -> DataFrame:
    """One row (load_year, load_month) per month from ``first`` to ``last`` inclusive."""
    lo, hi = first[0] * 12 + first[1] - 1, last[0] * 12 + last[1] - 1
    return spark.range(lo, hi + 1).select(
        F.floor(F.col("id") / 12).cast("int").alias("load_year"),
        (F.pmod(F.col("id"), F.lit(12)) + 1).cast("int").alias("load_month"),
    )


def in_months(months: Iterable[tuple], year: str = "Year", month: str = "Month") -> F.Column:
    """Whether a row's month is one of ``months``; None stands for NULL.

    Known months are compared by plain equality, so the filter reaches
    partition folders and file statistics.
    """

    def same(column: str, value: int | None) -> F.Column:
        return F.col(column).isNull() if value is None else F.col(column) == value

    found = F.lit(False)
    for y, m in months:
        found = found | (same(year, y) & same(month, m))
    return found
