"""Partition replacement: exact scope, emptied partitions, untouched neighbours."""

from __future__ import annotations

import pytest

from delaymart.plans import sinks


def _table(spark, rows):
    # Made-up rows: (Year, Month, value).
    return spark.createDataFrame(rows, "Year int, Month int, v string")


def _read(spark, path):
    return sorted(tuple(r) for r in sinks.read_back(spark, path, ["Year", "Month", "v"]).collect())


def test_replace_keeps_other_partitions_and_clears_emptied_ones(spark, scratch):
    path = f"{scratch}/t"
    base = _table(spark, [(2020, 1, "a"), (2020, 2, "b"), (2020, 3, "c")])
    sinks.overwrite_table(base, path, partition_by=["Year", "Month"])
    new = _table(spark, [(2020, 2, "B1"), (2020, 2, "B2")])
    sinks.replace_partitions(new, path, ["Year", "Month"], [(2020, 2), (2020, 3)])
    assert _read(spark, path) == [(2020, 1, "a"), (2020, 2, "B1"), (2020, 2, "B2")]
    sinks.replace_partitions(new, path, ["Year", "Month"], [(2020, 2), (2020, 3)])
    assert _read(spark, path) == [(2020, 1, "a"), (2020, 2, "B1"), (2020, 2, "B2")]


def test_rows_outside_the_listed_partitions_are_refused(spark, scratch):
    path = f"{scratch}/t"
    sinks.overwrite_table(_table(spark, [(2020, 1, "a")]), path, partition_by=["Year", "Month"])
    with pytest.raises(ValueError, match="outside"):
        sinks.replace_partitions(_table(spark, [(2020, 5, "x")]), path, ["Year", "Month"], [(2020, 2)])
    assert _read(spark, path) == [(2020, 1, "a")]


def test_overwrite_replaces_everything_and_append_adds(spark, scratch):
    path = f"{scratch}/t"
    sinks.overwrite_table(_table(spark, [(2020, 1, "a"), (2021, 1, "z")]), path, partition_by=["Year", "Month"])
    sinks.overwrite_table(_table(spark, [(2020, 2, "b")]), path, partition_by=["Year", "Month"])
    assert _read(spark, path) == [(2020, 2, "b")]
    sinks.append_table(_table(spark, [(2020, 2, "b")]), path, partition_by=["Year", "Month"])
    assert _read(spark, path) == [(2020, 2, "b"), (2020, 2, "b")]
