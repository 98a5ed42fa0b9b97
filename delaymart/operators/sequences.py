"""Order-dependent scans (previous row, running totals) that survive hot groups.

A window partitioned by a group puts the whole group in one task.  That is
fine for ordinary groups but not for a group holding a large share of the
rows (a placeholder tail number, say).  These scans count rows per group
first; groups above ``hot_rows`` rows are range-partitioned on
(group, order) so their rows spread over many tasks, scanned within each
partition, and stitched at partition boundaries from a per-partition summary
(one row per partition and group).  The range-partitioned hot rows are
checkpointed once, so both the scan and the summary see the same ranges
and a lost executor does not re-cut them.  The list of hot groups is at
most total rows / ``hot_rows`` long, so it is broadcast with a proven
bound.  Other groups use a plain window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delaymart.workspace import shared_root

HOT_GROUP_ROWS = 5_000_000
ROWS_PER_RANGE = 2_000_000


def _split_hot(df: DataFrame, group: list[str], hot_rows: int | None) -> tuple[DataFrame, DataFrame, int]:
    hot_rows = HOT_GROUP_ROWS if hot_rows is None else hot_rows
    counts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > hot_rows)
    hot = counts.collect()
    if not hot:
        return df, None, 0
    keys = df.sparkSession.createDataFrame(hot, counts.schema).drop("_rows")
    cond = None
    for g in group:
        c = df[g].eqNullSafe(keys[g])
        cond = c if cond is None else cond & c
    hot_part = df.join(F.broadcast(keys), cond, "left_semi")
    normal = df.join(F.broadcast(keys), cond, "left_anti")
    return normal, hot_part, sum(r["_rows"] for r in hot)


def _join_on_part(rows: DataFrame, summary: DataFrame, group: list[str]) -> DataFrame:
    """Left join of rows to their (partition, group) summary; NULL group keys match."""
    summary = summary.select(
        F.col("_pid").alias("_s_pid"), *[F.col(g).alias(f"_s_{g}") for g in group],
        *[c for c in summary.columns if c != "_pid" and c not in group],
    )
    cond = F.col("_pid") == F.col("_s_pid")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_s_{g}"))
    return rows.join(summary, cond, "left")


def _ranged(df: DataFrame, group: list[str], order: list[str], rows: int, rows_per_range: int | None) -> DataFrame:
    rows_per_range = ROWS_PER_RANGE if rows_per_range is None else rows_per_range
    parts = max(1, -(-rows // rows_per_range))
    # Range bounds come from sampling the input, whose order is not fixed, so
    # two evaluations could cut ranges differently.  The partition id is read
    # by two branches (local scan and boundary summary), so the ranged rows
    # are written once to the checkpoint folder and both branches read that.
    shared_root(df.sparkSession)
    ranged = df.repartitionByRange(parts, *group, *order).withColumn("_pid", F.spark_partition_id())
    return ranged.checkpoint()


def previous_values(
    df: DataFrame,
    group: list[str],
    order: list[str],
    values: list[str],
    prefix: str = "prev_",
    hot_rows: int | None = None,
    rows_per_range: int | None = None,
) -> DataFrame:
    """Add ``prev_<v>``: each value of the previous row of the group in ``order``.

    The first row of a group gets NULLs.  Ties in ``order`` are broken
    arbitrarily, so give a total order.
    """
    normal, hot, hot_total = _split_hot(df, group, hot_rows)
    w = Window.partitionBy(*group).orderBy(*order)
    out = normal.select("*", *[F.lag(v).over(w).alias(prefix + v) for v in values])
    if hot is None:
        return out
    ranged = _ranged(hot, group, order, hot_total, rows_per_range)
    local = Window.partitionBy("_pid", *group).orderBy(*order)
    ranged = ranged.select(
        "*",
        F.row_number().over(local).alias("_pos"),
        *[F.lag(v).over(local).alias("_local_" + v) for v in values],
    )
    last = ranged.groupBy("_pid", *group).agg(
        F.max_by(F.struct(*[F.col(v).alias(v) for v in values]), F.struct(*order)).alias("_last")
    )
    across = Window.partitionBy(*group).orderBy("_pid")
    carry = last.select("_pid", *group, F.lag("_last").over(across).alias("_carry"))
    joined = _join_on_part(ranged, carry, group)
    stitched = joined.select(
        *df.columns,
        *[
            F.when(F.col("_pos") == 1, F.col("_carry")[v]).otherwise(F.col("_local_" + v)).alias(prefix + v)
            for v in values
        ],
    )
    return out.unionByName(stitched)


def running_total(
    df: DataFrame,
    group: list[str],
    order: list[str],
    value: Column,
    name: str,
    how: str = "sum",
    hot_rows: int | None = None,
    rows_per_range: int | None = None,
) -> DataFrame:
    """Add ``name``: the running ``sum`` or ``max`` of ``value`` up to each row of its group."""
    agg = {"sum": F.sum, "max": F.max}[how]
    with_value = df.withColumn("_v", value)
    normal, hot, hot_total = _split_hot(with_value, group, hot_rows)
    upto = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = normal.withColumn(name, agg("_v").over(upto))
    if hot is None:
        return out.drop("_v")
    ranged = _ranged(hot, group, order, hot_total, rows_per_range)
    local = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ranged = ranged.withColumn("_local", agg("_v").over(local))
    parts = ranged.groupBy("_pid", *group).agg(agg("_v").alias("_part"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = parts.select("_pid", *group, agg("_part").over(before).alias("_carry"))
    joined = _join_on_part(ranged, carry, group)
    carry_col, local_col = F.col("_carry"), F.col("_local")
    if how == "sum":
        # Totals skip NULLs: NULL only while neither side has seen a value.
        combine = F.when(carry_col.isNull(), local_col).when(local_col.isNull(), carry_col).otherwise(
            carry_col + local_col
        )
    else:
        combine = F.greatest(carry_col, local_col)
    stitched = joined.select(*with_value.columns, combine.alias(name))
    return out.unionByName(stitched).drop("_v")
