"""Look up rows by keys of which a few may belong to a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FREQUENT = 1000


def look_up(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Left join of ``rows`` with ``found``, which holds each key once.

    The 1,000 most frequent keys are joined by broadcast, so their rows stay
    where they are.  Any other key has at most a thousandth of the rows, which
    a shuffle spreads well.  ``rows`` is read more than once and has no NULL keys.
    """
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
    frequent = F.broadcast(counts.orderBy(F.desc("n_rows"), key).limit(FREQUENT).select(key))
    hot = F.broadcast(found.join(frequent, key, "left_semi"))
    return (
        rows.join(frequent, key, "left_semi").join(hot, key, "left")
        .unionByName(rows.join(frequent, key, "left_anti").join(found, key, "left"))
    )
