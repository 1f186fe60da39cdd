"""Warehouse updates: only what changed is built, every table is right afterwards, a stopped build is made up for."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripmart.plans import updates, warehouse_sql
from tripmart.session import new_database
from tripmart.sources.tables import read_feed, read_zones


def deliveries(spark, folder):
    return {name: read_feed(spark, folder, name) for name in ("green", "yellow", "fhv")} | {"zones": read_zones(spark, folder)}


def rebuilt(report):
    return {r.table_name for r in report.collect() if r.rebuilt}


def test_changed_file_rebuilds_what_it_feeds(spark, sf_small, duck_small):
    db, now = new_database(spark, "updates"), deliveries(spark, sf_small)
    # A green file as it might have been published first: one fare differs, no row is missing.
    fare = F.when(F.col("filename") == "green_tripdata_2020-02.csv", F.col("fare_amount") + 1).otherwise(F.col("fare_amount"))
    before = now | {"green": now["green"].withColumn("fare_amount", fare)}
    assert rebuilt(updates.update_warehouse(spark, db, before)) == set(updates.MODELS)
    assert rebuilt(updates.update_warehouse(spark, db, before)) == set()
    assert rebuilt(updates.update_warehouse(spark, db, now)) == {
        "stage_green", "fact_trips", "monthly_zone_revenue", "quarterly_revenue", "monthly_fare_percentiles"}
    for table in updates.MODELS:
        assert_same(spark.table(f"{db}.{table}"), duck_small, getattr(warehouse_sql, f"{table.upper()}_SQL"))


def test_stopped_build_keeps_the_old_table_and_is_repeated(spark, sf_tiny, monkeypatch):
    db, now = new_database(spark, "updates"), deliveries(spark, sf_tiny)
    first = now | {"fhv": now["fhv"].filter("filename < 'fhv_tripdata_2021-12.csv'")}
    updates.update_warehouse(spark, db, first)
    stored = spark.table(f"{db}.fact_fhv_trips").count()

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setitem(updates.MODELS, "fact_fhv_trips", updates.MODELS["fact_fhv_trips"]._replace(build=stop))
        with pytest.raises(RuntimeError):
            updates.update_warehouse(spark, db, now)
    assert spark.table(f"{db}.fact_fhv_trips").count() == stored
    assert rebuilt(updates.update_warehouse(spark, db, now)) == {"fact_fhv_trips", "route_duration_percentiles"}


def test_digest_tells_where_a_missing_value_is(spark):
    schema = "a int, b int, filename string"
    one, other = (updates.source_state(spark.createDataFrame([row], schema)) for row in ((None, 1, "f"), (1, None, "f")))
    assert one.files == other.files == 1 and one != other
