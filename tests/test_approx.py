"""Approximate aggregates checked against exact brute-force answers within their error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.functions.columns import trip_seconds
from tripmart.plans import approx
from tripmart.plans.warehouse import fact_fhv_plan


def test_distinct_trips_within_three_rsd(spark, sf_small):
    got = {r.filename: r.approx_trips for r in approx.run_approx_distinct_trips(spark, sf_small, 0.05).collect()}
    raw = spark.read.parquet(f"{sf_small}/yellow_trips.parquet")
    exact = {r.filename: r.n for r in raw.groupBy("filename").agg(
        F.count_distinct(F.struct(*feeds.YELLOW.fingerprint_columns)).alias("n")).collect()}
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(got[name] - n) <= max(3 * 0.05 * n, 1 if n < 100 else 0), (name, got[name], n)


def test_distinct_counts_nulls_as_a_value(spark):
    df = spark.createDataFrame([("f", None, None, None, None, None), ("f", None, None, None, None, None),
                                ("f", 1, None, None, None, None)],
                               "filename string, VendorID int, tpep_pickup_datetime timestamp_ntz, "
                               "tpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int")
    assert approx.approx_distinct_trips(df, feeds.YELLOW).first().approx_trips == 2


def test_route_quantiles_within_rank_bound(spark, sf_small):
    got = approx.run_approx_route_duration_quantiles(spark, sf_small).collect()
    d = fact_fhv_plan(spark, sf_small).withColumn("duration", trip_seconds("pickup_datetime", "dropoff_datetime"))
    groups = d.groupBy("pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid").agg(
        F.sort_array(F.collect_list("duration")).alias("ds")).collect()
    values = {(r.pickup_year, r.pickup_month, r.pickup_locationid, r.dropoff_locationid): r.ds for r in groups}
    assert len(got) == len(values)
    for r in got:
        ds = values[(r.pickup_year, r.pickup_month, r.pickup_locationid, r.dropoff_locationid)]
        n = len(ds)
        assert r.num_obs == n
        for p, v in ((0.5, r.approx_p50), (0.9, r.approx_p90)):
            assert v in ds
            lo, hi = ds.index(v) + 1, n - ds[::-1].index(v)
            tol = max(1, math.ceil(0.01 * n))
            assert lo - tol <= p * n <= hi + tol
