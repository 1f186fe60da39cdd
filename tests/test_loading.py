"""Idempotent loads: reference SQL, reruns and replays."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tripmart import feeds
from tripmart.plans import loading as L
from tripmart.plans import loading_sql as Q
from tripmart.session import new_database
from tripmart.sources.tables import read_feed

CASES = [
    ("load_yellow_month", L.run_load_yellow_month, Q.LOAD_YELLOW_MONTH_SQL),
    ("load_green_month", L.run_load_green_month, Q.LOAD_GREEN_MONTH_SQL),
    ("load_fhv_month", L.run_load_fhv_month, Q.LOAD_FHV_MONTH_SQL),
    ("backfill_trips", L.run_backfill_trips, Q.BACKFILL_TRIPS_SQL),
    ("load_audit", L.run_load_audit, Q.LOAD_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, job, sql):
    assert assert_same(job(spark, sf_small), duck_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES[:4], ids=[c[0] for c in CASES[:4]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


def test_backfill_equals_month_by_month_loads(spark, sf_tiny):
    f = feeds.GREEN
    raw = read_feed(spark, sf_tiny, f)
    db = new_database(spark, "test_backfill")
    L.backfill(spark, raw, f"{db}.once", f)
    months = sorted(r[0] for r in raw.select("filename").distinct().collect())
    for name in months:
        y, m = name.split("_")[-1][:7].split("-")
        L.load_month(spark, raw, f"{db}.monthly", f, int(y), int(m))
    a = spark.table(f"{db}.once").drop("pickup_month")
    b = spark.table(f"{db}.monthly").drop("pickup_month")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_insert_only_keeps_batch_repeats_and_skips_known_keys(spark):
    schema = "unique_row_id string, v int, pickup_month string"
    db = new_database(spark, "test_merge")
    table = f"{db}.t"
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY (pickup_month)")
    spark.createDataFrame([("0", 0, "m"), ("1", 1, "m")], schema).write.insertInto(table)
    batch = spark.createDataFrame([("1", 9, "m"), ("2", 2, "m"), ("2", 2, "m")], schema)
    L.merge_insert_only(spark, table, batch)
    L.merge_insert_only(spark, table, batch)
    got = sorted((r.unique_row_id, r.v) for r in spark.table(table).collect())
    assert got == [("0", 0), ("1", 1), ("2", 2), ("2", 2)]


def test_fingerprint_separates_routes_that_concatenate_alike(spark):
    from tripmart.functions.columns import row_fingerprint
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    fps = [r[0] for r in df.select(row_fingerprint(["a", "b"])).collect()]
    assert fps[0] != fps[1]
    joined = [r[0] for r in df.select(row_fingerprint(["a", "b"], separator="")).collect()]
    assert joined[0] == joined[1]


def test_load_reads_only_touched_partitions(spark, sf_tiny):
    f = feeds.YELLOW
    db = new_database(spark, "test_prune")
    table = f"{db}.t"
    raw = read_feed(spark, sf_tiny, f)
    L.load_month(spark, raw, table, f, 2019, 3)
    plan = spark.table(table).filter(F.col("pickup_month").isin("2019-03"))._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PartitionFilters" in plan and "pickup_month" in plan


def test_replaced_file_withdraws_trips_and_brings_back_later_copies(spark):
    from tripmart import feeds
    from tripmart.plans import loading
    from tripmart.session import new_database
    feed = feeds.YELLOW

    def trips(*rows):
        """Rows made up for the test: file month, vendor, pickup time, fare."""
        return spark.createDataFrame([(v, p, fare, feed.file_name(2019, m)) for m, v, p, fare in rows],
                                     "VendorID int, p string, fare_amount double, filename string").selectExpr(
            *[{"VendorID": "VendorID", "tpep_pickup_datetime": "CAST(p AS timestamp_ntz) AS tpep_pickup_datetime",
               "fare_amount": "fare_amount"}.get(f.name, f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}")
              for f in feed.schema.fields], "filename")

    other = [(1, 1, "2019-01-05 10:00:00", 5.0), (3, 2, "2019-02-07 10:00:00", 8.0)]
    first = [(2, 2, "2019-02-07 10:00:00", 7.0), (2, 3, "2019-02-08 10:00:00", 9.0), (2, 4, "2018-06-01 00:00:00", 1.0), (2, 5, None, 2.0)]
    table = f"{new_database(spark, 'test_replace')}.target"
    loading.backfill(spark, trips(*other, *first), table, feed)
    for _ in range(2):
        loading.replace_file(spark, table, feed, trips(*other, (2, 3, "2019-02-08 10:00:00", 9.5)), feed.file_name(2019, 2))
        got = sorted((r.VendorID, r.fare_amount, r.filename[-6:-4]) for r in loading.target_table(spark, table, feed).collect())
        assert got == [(1, 5.0, "01"), (2, 8.0, "03"), (3, 9.5, "02")]


def test_ensured_tables_list_every_column_with_its_type(spark, sf_tiny):
    got = L.run_ensure_trip_tables(spark, sf_tiny).collect()
    want = [(f"{f.table}_target", i, name, kind) for f in (feeds.YELLOW, feeds.GREEN, feeds.FHV) for i, (name, kind) in enumerate(
        [("unique_row_id", "string"), ("filename", "string"), *((c.name, c.dataType.simpleString()) for c in f.schema.fields)], start=1)]
    assert sorted((r.table_name, r.ordinal, r.column_name, r.data_type) for r in got) == sorted(want)
    assert all(r.comment for r in got)
