"""Register upserts and version history."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same
from tripmart.operators.merge import scd2, upsert
from tripmart.plans import registry as R
from tripmart.plans import registry_sql as Q

CASES = [
    ("upsert_base_registry", R.run_upsert_base_registry, Q.UPSERT_BASE_REGISTRY_SQL),
    ("scd2_base_registry", R.run_scd2_base_registry, Q.SCD2_BASE_REGISTRY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, job, sql):
    assert assert_same(job(spark, sf_small), duck_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_scd2_handles_changes_gaps_and_nulls(spark):
    d = [dt.date(2020, m, 1) for m in (1, 3, 5, 7)]
    rows = [
        ("A", d[0], "x"), ("A", d[1], "x"), ("A", d[2], "y"), ("A", d[3], "y"),
        ("B", d[0], None), ("B", d[1], None),            # gone after March
        ("C", d[1], "z"), ("C", d[3], "z"),              # absent in May, back in July
        ("D", d[2], "w"), ("D", d[2], "w"),              # repeated row counts once; gone in July
    ]
    df = spark.createDataFrame(rows, "base_num string, snapshot_date date, name string")
    got = sorted(tuple(r) for r in scd2(df, "base_num", "snapshot_date", ["name"]).collect())
    assert got == [
        ("A", "x", d[0], d[2]), ("A", "y", d[2], None),
        ("B", None, d[0], d[2]),
        ("C", "z", d[1], d[2]), ("C", "z", d[3], None),
        ("D", "w", d[2], d[3]),
    ]


def test_upsert_replaces_inserts_and_never_deletes(spark):
    schema = "k string, v int"
    target = spark.createDataFrame([("a", 1), ("b", 2)], schema)
    batch = spark.createDataFrame([("b", 20), ("c", 30), ("c", 30)], schema)
    got = sorted(tuple(r) for r in upsert(target, batch, ["k"]).collect())
    assert got == [("a", 1), ("b", 20), ("c", 30)]


def test_upsert_rewrites_only_the_buckets_of_its_keys(spark):
    from pyspark.sql import functions as F
    from tripmart.operators.merge import BUCKET, upsert_buckets
    from tripmart.session import new_database
    table, schema = f"{new_database(spark, 'test_buckets')}.t", "k string, v int"
    upsert_buckets(spark, table, spark.createDataFrame([(f"k{i}", i) for i in range(100)], schema), ["k"])
    files = lambda: {(r[0], r[1]) for r in spark.table(table).select(BUCKET, F.col("_metadata.file_path")).distinct().collect()}
    before = files()
    upsert_buckets(spark, table, spark.createDataFrame([("k7", -7)], schema), ["k"])
    assert len(before) == 8 and len({b for b, _ in before ^ files()}) == 1
    assert sorted(r.v for r in spark.table(table).collect()) == sorted([-7, *(i for i in range(100) if i != 7)])
