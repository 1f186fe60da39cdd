"""Warehouse models against their reference SQL on DuckDB."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tripmart.plans import warehouse as W
from tripmart.plans import warehouse_sql as Q

CASES = [
    ("stage_green", W.run_stage_green, Q.STAGE_GREEN_SQL),
    ("stage_yellow", W.run_stage_yellow, Q.STAGE_YELLOW_SQL),
    ("stage_fhv", W.run_stage_fhv, Q.STAGE_FHV_SQL),
    ("dim_zones", W.run_dim_zones, Q.DIM_ZONES_SQL),
    ("fact_trips", W.run_fact_trips, Q.FACT_TRIPS_SQL),
    ("fact_fhv_trips", W.run_fact_fhv_trips, Q.FACT_FHV_TRIPS_SQL),
    ("monthly_zone_revenue", W.run_monthly_zone_revenue, Q.MONTHLY_ZONE_REVENUE_SQL),
    ("quarterly_revenue", W.run_quarterly_revenue, Q.QUARTERLY_REVENUE_SQL),
    ("quarterly_growth", W.run_quarterly_growth, Q.QUARTERLY_GROWTH_SQL),
    ("monthly_fare_percentiles", W.run_monthly_fare_percentiles, Q.MONTHLY_FARE_PERCENTILES_SQL),
    ("fare_percentiles_for_month", W.run_fare_percentiles_for_month, Q.FARE_PERCENTILES_FOR_MONTH_SQL),
    ("route_duration_percentiles", W.run_route_duration_percentiles, Q.ROUTE_DURATION_PERCENTILES_SQL),
    ("monthly_revenue_report", W.run_monthly_revenue_report, Q.MONTHLY_REVENUE_REPORT_SQL),
    ("hourly_zone_revenue", W.run_hourly_zone_revenue, Q.HOURLY_ZONE_REVENUE_SQL),
    ("hourly_revenue_by_service", W.run_hourly_revenue_by_service, Q.HOURLY_REVENUE_BY_SERVICE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, job, sql):
    assert assert_same(job(spark, sf_small), duck_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES[:7], ids=[c[0] for c in CASES[:7]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_nth_slowest_route_has_the_nth_p90(spark, sf_small, duck_small):
    from tripmart.plans import marts
    route = W.run_route_duration_percentiles(spark, sf_small)
    got = marts.nth_slowest_route(route, 2019, 11, None, 2).collect()
    want = duck_small.sql(f"""
        SELECT pickup_zone, p90 FROM (
          SELECT pickup_zone, p90, row_number() OVER (PARTITION BY pickup_zone ORDER BY p90 DESC) AS r
          FROM ({Q.ROUTE_DURATION_PERCENTILES_SQL}) WHERE pickup_year = 2019 AND pickup_month = 11)
        WHERE r = 2""").fetchall()
    assert len(got) == len(want) > 0
    want = dict(want)
    for r in got:
        assert abs(r.p90 - want[r.pickup_zone]) < 1e-6
    some = sorted(want)[:2]
    chosen = marts.nth_slowest_route(route, 2019, 11, some, 2).collect()
    assert sorted(r.pickup_zone for r in chosen) == some
