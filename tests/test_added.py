"""File-month audit, late deliveries, trips by licence status at pickup, market shares and reconciliation."""

from __future__ import annotations

import pytest
from tripmart.plans import registry


def test_base_trips_count_every_trip_with_a_base(spark, sf_small):
    out = registry.run_monthly_base_trips(spark, sf_small)
    fhv = spark.read.parquet(f"{sf_small}/fhv_trips.parquet")
    assert out.groupBy().sum("trips").first()[0] == fhv.filter("dispatching_base_num IS NOT NULL").count()
