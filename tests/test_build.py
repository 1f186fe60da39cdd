"""The whole warehouse build: dependency order, row counts and stopping on failed checks."""

from __future__ import annotations

import pytest

from tripmart.plans import quality
from tripmart.plans.warehouse import WAREHOUSE_TABLES, build_warehouse
from tripmart.plans import warehouse_sql as Q
from tripmart.session import new_database


def test_build_reports_every_table_with_reference_counts(spark, sf_small, duck_small):
    got = {r.table_name: r.row_count for r in build_warehouse(spark, sf_small, new_database(spark, "wh")).collect()}
    assert list(got) == WAREHOUSE_TABLES
    for name, sql in (("stage_green", Q.STAGE_GREEN_SQL), ("fact_trips", Q.FACT_TRIPS_SQL),
                      ("monthly_zone_revenue", Q.MONTHLY_ZONE_REVENUE_SQL),
                      ("route_duration_percentiles", Q.ROUTE_DURATION_PERCENTILES_SQL)):
        assert got[name] == duck_small.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def test_build_stops_on_failed_error_check(spark, odd_dir):
    with pytest.raises(quality.QualityError):
        build_warehouse(spark, odd_dir, new_database(spark, "wh_odd"))


def test_year_filtered_marts_prune_the_stored_fact(spark, sf_tiny):
    from tripmart.plans import marts
    db = new_database(spark, "wh_prune")
    build_warehouse(spark, sf_tiny, db, run_checks=False)
    plan = marts.quarterly_revenue(spark.table(f"{db}.fact_trips"), 2019, 2020)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters: [isnotnull(pickup_year" in plan
