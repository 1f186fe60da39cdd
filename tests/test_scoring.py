"""Per-partition scoring jobs against reference SQL."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.oracle import assert_same
from tripmart.plans import scoring as X
from tripmart.plans import scoring_sql as Q
from tripmart.sources.tables import read_zones

CASES = [
    ("score_duration_batches", X.run_score_duration_batches, Q.SCORE_DURATION_BATCHES_SQL),
    ("lookup_with_resource", X.run_lookup_with_resource, Q.LOOKUP_WITH_RESOURCE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, job, sql):
    assert assert_same(job(spark, sf_small), duck_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_model_loads_once_per_partition(spark):
    loads = spark.sparkContext.accumulator(0)

    class Counting(X.DistanceModel):
        def __init__(self):
            loads.add(1)

    df = spark.range(1000).selectExpr("CAST(id AS DOUBLE) AS trip_distance").repartition(3)
    out = X.score_batches(df, Counting, "trip_distance")
    assert out.filter("predicted_duration = trip_distance * 5").count() == 1000
    assert loads.value == 3


def test_zone_lookup_is_a_single_file(spark, sf_small):
    # Executors of a cluster can fetch a local file, but no local folder.
    lookup = Path(unquote(urlparse(X.store_zone_lookup(spark, read_zones(spark, sf_small))).path))
    assert lookup.is_file() and lookup.suffix == ".parquet"


def test_lookup_in_an_empty_zone_table(spark):
    zones = spark.createDataFrame([], "locationid int, borough string, zone string, service_zone string")
    trips = spark.createDataFrame([(1,), (None,)], "PULocationID int")
    found = X.lookup_zones(trips, X.store_zone_lookup(spark, zones)).collect()
    assert [(r.zone, r.borough) for r in found] == [(None, None)] * 2
