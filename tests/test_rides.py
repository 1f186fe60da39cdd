"""Ride API jobs: reference SQL, waves, growing schemas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripmart.plans import rides
from tripmart.plans import rides_sql as Q
from tripmart.session import new_database

CASES = [
    ("flatten_ride_records", rides.run_flatten_ride_records, Q.FLATTEN_RIDE_RECORDS_SQL),
    ("split_ride_children", rides.run_split_ride_children, Q.SPLIT_RIDE_CHILDREN_SQL),
    ("evolve_ride_schema", rides.run_evolve_ride_schema, Q.EVOLVE_RIDE_SCHEMA_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, job, sql):
    assert assert_same(job(spark, sf_small), duck_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_paged_read_returns_every_record_of_every_run(spark, sf_small):
    got = rides.run_read_ride_pages(spark, sf_small)
    stored = rides.explode_pages(spark.read.parquet(f"{sf_small}/ride_pages.parquet"))
    assert got.select("api_page", "position", "record_hash").exceptAll(
        stored.select("api_page", "position", "record_hash")).count() == 0
    assert got.count() == stored.count()


def test_schema_grows_batch_by_batch_and_ends_equal_to_one_pass(spark, sf_small):
    records = rides.explode_pages(spark.read.parquet(f"{sf_small}/ride_pages.parquet"))
    table = f"{new_database(spark, 'test_evolve')}.rides"
    first_batch = records.filter(F.col("api_page") <= 3)
    rides.evolve_in_batches(spark, first_batch, table, batch_pages=3)
    early = set(spark.table(table).columns)
    out = rides.evolve_in_batches(spark, records.filter(F.col("api_page") > 3), table, batch_pages=3)
    assert {"surcharge__congestion", "surcharge__airport"} - early
    assert set(out.columns) >= early
    whole = rides.flatten_records(records)
    assert out.select(whole.columns).exceptAll(whole).count() == 0
    assert whole.exceptAll(out.select(whole.columns)).count() == 0
