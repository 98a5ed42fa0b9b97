"""Rollup-pipeline jobs against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from delaymart.plans import ingest_jobs, rollup_jobs as J

CASES = [
    ("carrier_dim", J.carrier_dim, J.CARRIER_DIM_SQL),
    ("airport_dim", J.airport_dim, J.AIRPORT_DIM_SQL),
    ("lookup_duplicate_codes", J.lookup_duplicate_codes, J.LOOKUP_DUPLICATE_CODES_SQL),
    ("join_carrier", J.join_carrier, J.JOIN_CARRIER_SQL),
    ("join_origin", J.join_origin, J.JOIN_ORIGIN_SQL),
    ("join_dest", J.join_dest, J.JOIN_DEST_SQL),
    ("enriched_flights", J.enriched_flights, J.ENRICHED_FLIGHTS_SQL),
    ("daily_by_airline", J.daily_by_airline, J.DAILY_BY_AIRLINE_SQL),
    ("daily_by_origin", J.daily_by_origin, J.DAILY_BY_ORIGIN_SQL),
    ("daily_by_dest", J.daily_by_dest, J.DAILY_BY_DEST_SQL),
    ("preview_rollup", J.preview_rollup, J.PREVIEW_ROLLUP_SQL),
    ("scan_history", J.scan_history, J.SCAN_HISTORY_SQL),
    ("scan_month", J.scan_month, J.SCAN_MONTH_SQL),
    ("full_rebuild", J.full_rebuild, J.FULL_REBUILD_SQL),
    ("monthly_increment", J.monthly_increment, J.MONTHLY_INCREMENT_SQL),
    ("sink_overwrite", J.sink_overwrite, J.SINK_OVERWRITE_SQL),
    ("sink_append_replay", J.sink_append_replay, J.SINK_APPEND_REPLAY_SQL),
    ("rollup_reconciliation", J.rollup_reconciliation, J.ROLLUP_RECONCILIATION_SQL),
    ("refresh_lookups", ingest_jobs.refresh_lookups, ingest_jobs.REFRESH_LOOKUPS_SQL),
    ("monthly_from_daily", J.monthly_from_daily, J.MONTHLY_FROM_DAILY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_tables(spark, odd_root, name, job, sql):
    assert_same_rows(job(spark, odd_root), odd_root, sql)


@pytest.mark.parametrize("name,job,sql", CASES[7:10], ids=[c[0] for c in CASES[7:10]])
def test_rollups_match_sql_on_small_tables(spark, small_root, name, job, sql):
    assert_same_rows(job(spark, small_root), small_root, sql)


def test_rollups_account_for_every_flight(spark, odd_root):
    from pyspark.sql import functions as F

    landed = spark.read.parquet(f"{odd_root}/ontime_landed.parquet").count()
    for job in (J.daily_by_airline, J.daily_by_origin, J.daily_by_dest):
        assert job(spark, odd_root).agg(F.sum("n_flights")).first()[0] == landed
