"""Type inference for text columns, on request.

Scans the data once and, per column, picks the narrowest type every
non-NULL value fits: int, bigint, double, date (yyyy-MM-dd), boolean, else
string.  A column with no values, or with one value that fits nothing
narrower (``oops`` in a delay column), stays string, so the inferred types
of a column can change from one delivery to the next.  Fixed schemas avoid
that; this exists for loads that want inferred types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaymart.functions.expressions import DATE_PATTERN, INTEGER_PATTERN

FLOAT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_PATTERN = r"^(?i)(true|false)$"

_CANDIDATES: list[tuple[str, T.DataType]] = [
    ("int", T.IntegerType()),
    ("bigint", T.LongType()),
    ("double", T.DoubleType()),
    ("date", T.DateType()),
    ("boolean", T.BooleanType()),
]


def _fits(c: F.Column, kind: str) -> F.Column:
    if kind == "int":
        return c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull()
    if kind == "bigint":
        return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()
    if kind == "double":
        return c.rlike(FLOAT_PATTERN)
    if kind == "date":
        return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()
    return c.rlike(BOOLEAN_PATTERN)


def infer_types(df: DataFrame, columns: list[str]) -> dict[str, T.DataType]:
    """Narrowest fitting type per column, from one aggregation pass."""
    aggs = [F.count(F.col(c)).alias(f"{c}\u0000n") for c in columns]
    for c in columns:
        for kind, _ in _CANDIDATES:
            aggs.append(F.bool_and(F.col(c).isNull() | _fits(F.col(c), kind)).alias(f"{c}\u0000{kind}"))
    row = df.agg(*aggs).first().asDict()
    chosen: dict[str, T.DataType] = {}
    for c in columns:
        chosen[c] = T.StringType()
        if not row[f"{c}\u0000n"]:
            continue
        for kind, dtype in _CANDIDATES:
            if row[f"{c}\u0000{kind}"]:
                chosen[c] = dtype
                break
    return chosen


def apply_types(df: DataFrame, types: dict[str, T.DataType]) -> DataFrame:
    """Cast the named text columns to the given types; others pass through."""
    out = []
    for c in df.columns:
        dtype = types.get(c)
        if dtype is None or isinstance(dtype, T.StringType):
            out.append(F.col(c))
        elif isinstance(dtype, T.DateType):
            out.append(F.try_to_date(F.col(c), "yyyy-MM-dd").alias(c))
        else:
            out.append(F.col(c).try_cast(dtype).alias(c))
    return df.select(*out)
