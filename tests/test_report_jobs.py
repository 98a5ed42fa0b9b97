"""Report jobs against DuckDB statements over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from delaymart.plans import report_jobs as R

NAMES = [
    "monthly_by_airline", "cancellations_daily", "on_time_rate_airline_month", "hourly_departure_profile",
    "quarter_pivot_airline", "airline_origin_cube", "delay_share_by_carrier_origin", "route_daily",
    "landing_lag_report", "stray_rows_by_period", "calendar_mismatch", "unmatched_codes",
    "duplicate_flight_rows", "missing_months", "airline_rank_month", "yoy_airline_month",
    "rolling_7day_airline", "top_delayed_origins_month", "tail_daily_legs", "tail_rotation_breaks",
    "delay_propagation_chains", "tail_sessions", "daily_airline_filled", "arrival_delay_histogram", "route_service_periods",
]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql_on_odd_tables(spark, odd_root, name):
    job = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    assert_same_rows(job(spark, odd_root), odd_root, sql)
