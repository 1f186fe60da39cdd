"""Hand-made inputs with hand-computed answers for the semantics that are easy to get wrong."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.functions import columns as C
from tripmart.operators.relational import deduplicate, percentiles_by
from tripmart.plans import marts, staging


def _green_rows(spark, rows):
    """Green rows from (vendor, pickup, pu, do, fare, payment) tuples; other columns fixed."""
    full = []
    for vendor, pickup, pu, do, fare, pay in rows:
        full.append((vendor, pickup, pickup + dt.timedelta(minutes=10), "N", 1, pu, do, 1, 1.0, fare, 0.0, 0.5,
                     0.0, 0.0, None, 0.3, fare + 0.8, pay, 1, None, "green_tripdata_2020-01.csv"))
    return spark.createDataFrame(full, feeds.GREEN.schema_with_filename)


def _zones(spark):
    return spark.createDataFrame([(1, "A", "Alpha", "Boro Zone"), (2, "B", "Beta", "Yellow Zone"),
                                  (3, "B", "Beta", "Boro Zone"), (9, "Unknown", "NA", "N/A")],
                                 feeds.ZONES_SCHEMA)


def test_distance_buckets_are_right_closed(spark):
    df = spark.createDataFrame([(-1.0,), (1.0,), (3.0,), (7.0,), (10.0,), (10.01,), (None,)], "d double")
    label, rank = C.bucketize("d")
    got = [(r[0], r[1]) for r in df.select(label, rank).collect()]
    assert got == [("1_mile", 1), ("1_mile", 1), ("1_to_3_miles", 2), ("3_to_7_miles", 3),
                   ("7_to_10_miles", 4), ("more_than_10_miles", 5), ("error", 6)]


def test_base_ids(spark):
    df = spark.createDataFrame([("B02884",), ("B00021",), ("B00009",), ("B04096",), (None,)], "b string")
    assert [r[0] for r in df.select(C.base_id("b")).collect()] == ["s/b44", "s/015", "a/009", "e/1000", None]


def test_growth_is_a_fraction_and_null_on_zero_or_null_base(spark):
    df = spark.createDataFrame([(100.0, None), (0.0, 100.0), (50.0, 0.0), (125.0, 100.0)], "now double, before double")
    assert [r[0] for r in df.select(C.safe_growth("now", "before")).collect()] == [None, -1.0, None, 0.25]


def test_quarterly_growth_over_three_years(spark):
    q = spark.createDataFrame([(y, "Q1", "Green", decimal.Decimal(v)) for y, v in ((2019, "100"), (2020, "0"),
                                                                                   (2021, "50"))],
                              "pickup_year int, pickup_quarter string, service_type string, "
                              "total_amount decimal(18,2)")
    out = marts.quarterly_growth(marts.quarterly_revenue(q, 2019, 2021)).collect()
    assert [(r.pickup_year, r.percent_change) for r in sorted(out, key=lambda r: r.pickup_year)] == \
        [(2019, None), (2020, -1.0), (2021, None)]


def test_percentiles_interpolate(spark):
    df = spark.createDataFrame([(1, float(v)) for v in (1, 2, 3, 4)], "k int, v double")
    r = percentiles_by(df, ["k"], "v", [0.5, 0.9, 0.95, 0.97], ["p50", "p90", "p95", "p97"]).first()
    assert abs(r.p50 - 2.5) < 1e-9 and abs(r.p90 - 3.7) < 1e-9
    assert abs(r.p95 - 3.85) < 1e-9 and abs(r.p97 - 3.91) < 1e-9


def test_staging_keeps_one_whole_row_per_key_under_any_partitioning(spark):
    t = dt.datetime(2020, 1, 5, 8, 0)
    raw = _green_rows(spark, [(1, t, 1, 2, 5.0, 1), (1, t, 1, 2, 7.0, None), (None, t, 1, 2, 9.0, 1)])
    a = staging.stage_green(raw).collect()
    b = staging.stage_green(raw.repartition(3)).collect()
    assert len(a) == 1 and a == b
    assert a[0].fare_amount in (decimal.Decimal("5.00"), decimal.Decimal("7.00"))


def test_null_payment_becomes_zero_and_empty(spark):
    t = dt.datetime(2020, 1, 5, 8, 0)
    r = staging.stage_green(_green_rows(spark, [(2, t, 1, 2, 5.0, None)])).first()
    assert r.payment_type == 0 and r.payment_type_description == "EMPTY"


def test_fact_drops_unknown_unmatched_and_null_zones_and_keeps_both_feeds(spark):
    t = dt.datetime(2020, 1, 5, 8, 0)
    g = _green_rows(spark, [(1, t, 1, 2, 5.0, 1), (2, t, 9, 2, 5.0, 1), (1, t + dt.timedelta(hours=1), 1, 77, 5.0, 1),
                            (1, t + dt.timedelta(hours=2), None, 2, 5.0, 1)])
    y = staging.stage_yellow(spark.createDataFrame(
        [(1, t, t, 1, 1.0, 1, "N", 1, 2, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, 5.8, None, "y")],
        feeds.YELLOW.schema_with_filename))
    fact = marts.fact_trips(staging.stage_green(g), y, staging.dim_zones(_zones(spark))).collect()
    assert sorted(r.service_type for r in fact) == ["Green", "Yellow"]
    assert fact[0].tripid == fact[1].tripid


def test_mart_sums_are_exact_and_names_merge(spark):
    t = dt.datetime(2020, 1, 5, 8, 0)
    g = _green_rows(spark, [(1, t, 2, 1, 0.10, 1), (1, t + dt.timedelta(minutes=1), 3, 1, 0.20, 1),
                            (1, t + dt.timedelta(minutes=2), 2, 1, 0.30, 1)])
    y = staging.stage_yellow(spark.createDataFrame(
        [(1, t, t, 1, 1.0, 1, "N", 2, 1, 1, 1.0, 0.0, 0.5, 0.0, 0.0, 0.3, 1.8, None, "y")],
        feeds.YELLOW.schema_with_filename))
    fact = marts.fact_trips(staging.stage_green(g), y, staging.dim_zones(_zones(spark)))
    rows = {r.service_type: r for r in marts.monthly_zone_revenue(fact).collect()}
    assert rows["Green"].pickup_zone == "Beta" and rows["Green"].total_monthly_trips == 3
    assert rows["Green"].revenue_monthly_fare == decimal.Decimal("0.60")
    assert rows["Green"].revenue_monthly_ehail_fee is None
    assert rows["Yellow"].revenue_monthly_ehail_fee == decimal.Decimal("0.00")


def test_full_outer_join_keeps_null_zones_apart(spark):
    h = dt.datetime(2020, 1, 1, 8)
    g = spark.createDataFrame([(h, None, 1.0, 1), (h, 1, 2.0, 1)], "hour timestamp_ntz, zone int, amount double, "
                                                                   "number_records bigint")
    y = spark.createDataFrame([(h, None, 3.0, 1)], "hour timestamp_ntz, zone int, amount double, number_records bigint")
    joined = g.select("hour", "zone", F.col("amount").alias("ga")).join(
        y.select("hour", "zone", F.col("amount").alias("ya")), ["hour", "zone"], "full_outer")
    assert joined.filter(F.col("zone").isNull()).count() == 2
    out = marts.hourly_revenue_by_service(g, y, _zones(spark)).collect()
    assert [(r.zone_id, r.green_amount, r.yellow_amount) for r in out] == [(1, 2.0, None)]


def test_deduplicate_reduces_a_hot_key_map_side(spark):
    df = spark.range(20000).select(F.lit(1).alias("k"), (F.col("id") % 7).alias("v")).repartition(4)
    out = deduplicate(df, ["k"])
    assert out.collect() == [(1, 6)]


def test_percentile_over_puts_the_group_value_on_every_row(spark):
    from tripmart.operators.relational import percentile_over
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (2, 5.0)], "k int, v double")
    got = sorted((r.k, r.v, round(r.p90, 6)) for r in percentile_over(df, ["k"], "v", 0.9, "p90").collect())
    assert got == [(1, 1.0, 3.7), (1, 2.0, 3.7), (1, 3.0, 3.7), (1, 4.0, 3.7), (2, 5.0, 5.0)]


def test_strict_cast_fails_and_safe_cast_gives_null(spark):
    import pytest
    df = spark.createDataFrame([("x",)], "s string")
    assert df.select(C.safe_cast("s", "int")).first()[0] is None
    with pytest.raises(Exception):
        df.select(C.cast_strict("s", "int")).collect()


def test_file_stats_report_bytes_and_rows(spark, sf_tiny):
    from tripmart.sources.files import file_stats
    out = file_stats(spark.read.parquet(f"{sf_tiny}/green_trips.parquet")).collect()
    assert len(out) == 1 and out[0].file_bytes > 0 and out[0].rows == spark.read.parquet(
        f"{sf_tiny}/green_trips.parquet").count()


# Messages, pages and columns that used to lose or change rows ------------------------------


def _message(trip, amount, pickup="2020-03-08 02:30:00"):
    return f'{{"trip_id": {trip}, "service": "green", "vendor_id": 1, "pickup_datetime": "{pickup}", "pulocation_id": 7, "total_amount": {amount}}}'


def test_times_and_large_integers_keep_their_value(spark):
    from tripmart.functions import columns as C
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT '2020-03-08 02:30:00' AS t, '2020-02-31 00:00:00' AS no, 9007199254740993 AS n").select(
            C.parse_timestamp("t").cast("string"), C.parse_timestamp("no"), C.coerce_long("n"),
            C.hour_of_instant(C.as_instant(C.parse_timestamp("t"))).cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2020-03-08 02:30:00", None, 9007199254740993, "2020-03-08 02:00:00")


def test_a_run_ends_at_a_missing_page(spark, tmp_path):
    from tripmart.sources.pages import read_paginated, run_starts, table_fetch
    pages = spark.createDataFrame([(p, "[1]") for p in (1, 2, 4, 5)] + [(6, "[]")], "api_page long, body string")
    got = read_paginated(spark, table_fetch(pages), run_starts(pages), str(tmp_path / "out"), wave=2)
    assert sorted(r.api_page for r in got.collect()) == [1, 2, 4, 5]


def test_refresh_keeps_other_months_without_the_session_setting(spark, sf_tiny):
    from tripmart.plans import incremental, marts, staging
    from tripmart.session import new_database
    from tripmart.sources.tables import read_feed, read_zones
    fact = marts.fact_trips(staging.stage_green(read_feed(spark, sf_tiny, "green")),
                            staging.stage_yellow(read_feed(spark, sf_tiny, "yellow")), staging.dim_zones(read_zones(spark, sf_tiny)))
    table, setting = f"{new_database(spark, 'test_static')}.mart", "spark.sql.sources.partitionOverwriteMode"
    incremental.write_revenue_mart(spark, fact, table)
    before, mode = spark.table(table).count(), spark.conf.get(setting)
    spark.conf.set(setting, "static")
    try:
        assert incremental.refresh_months(spark, table, fact, ["2019-01", None]).count() == before
        assert spark.conf.get(setting) == "static"
        emptied = incremental.refresh_months(spark, table, fact.filter("false"), ["2019-01", None])
        assert 0 < emptied.count() < before and emptied.filter("revenue_month = '2019-01-01'").count() == 0
    finally:
        spark.conf.set(setting, mode)


def test_every_month_has_its_number_of_files(spark, sf_small, tmp_path):
    import glob

    from tripmart.plans.storage import csv_to_parquet
    from tripmart.sources.tables import read_feed
    csv_to_parquet(read_feed(spark, sf_small, "green"), str(tmp_path / "out"), files_per_month=4)
    months = glob.glob(f"{tmp_path}/out/year=*/month=*")
    assert months and all(len(glob.glob(f"{m}/*.parquet")) == 4 for m in months)


def test_missing_model_input_gets_the_training_mean(spark, sf_small):
    from tripmart.plans import tips
    model, _, features = tips.trained_model(spark, sf_small)
    imputer = next(s for s in model.stages if type(s).__name__ == "ImputerModel")
    mean = imputer.surrogateDF.first()["__num_passenger_count"]
    got = model.transform(features.filter("passenger_count IS NULL")).select("__imp_passenger_count").distinct().collect()
    assert mean > 1 and [round(r[0], 9) for r in got] == [round(mean, 9)]
