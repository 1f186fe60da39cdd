"""Predicted trip durations: actual minutes, error against five minutes a mile, no look ahead."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.plans import durations
from tripmart.sources.tables import read_feed

ACTUAL_SQL = """
    SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
           date_diff('microsecond', lpep_pickup_datetime, lpep_dropoff_datetime) / 6e7 AS actual_duration
    FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2021-07-01'"""


def test_actual_durations_and_error(spark, odd_dir, duck_odd):
    from tests.oracle import assert_same
    out = durations.run_predict_trip_duration(spark, odd_dir).cache()
    assert assert_same(out.drop("predicted_duration"), duck_odd, ACTUAL_SQL) > 0
    error = lambda predicted: F.avg(F.abs(F.col("actual_duration") - predicted))
    ours, simple, least, missing = out.agg(
        error(F.col("predicted_duration")), error(F.when(F.col("trip_distance").isNotNull(), F.col("trip_distance") * 5)),
        F.min("predicted_duration"), F.count_if(F.col("predicted_duration").isNull())).first()
    assert ours < 0.8 * simple and least >= 0 and missing == 0


def test_later_trips_do_not_change_predictions(spark, sf_tiny):
    trips = read_feed(spark, sf_tiny, feeds.GREEN)
    late = F.col("lpep_pickup_datetime") >= F.lit("2021-10-01").cast("timestamp_ntz")
    before = durations.predict_trip_duration(trips, "2021-07-01").filter(~late)
    after = durations.predict_trip_duration(trips.filter(~late), "2021-07-01")
    assert sorted(map(str, before.collect())) == sorted(map(str, after.collect()))


def test_route_median_comes_first_and_no_past_gives_zero(spark):
    # Trips made up for this test: 10 minutes on one route, 40 on all others; the last two come later.
    schema = "VendorID int, lpep_pickup_datetime string, minutes int, PULocationID int, DOLocationID int, trip_distance double"
    past = [(1, "2021-01-01 08:00:00", 10, 1, 2, 3.0)] * 50 + [(1, "2021-01-01 08:00:00", 40, i, i, 3.0) for i in range(60)]
    rows = spark.createDataFrame(past + [(1, "2021-08-01 08:00:00", None, 1, 2, None), (None, "2021-08-01 08:00:00", 5, None, 9, None)], schema)
    trips = rows.withColumn("lpep_pickup_datetime", F.col("lpep_pickup_datetime").cast("timestamp_ntz")).withColumn(
        "lpep_dropoff_datetime", F.col("lpep_pickup_datetime") + F.make_dt_interval(mins=F.col("minutes")))
    got = {(r.VendorID, r.actual_duration, r.predicted_duration) for r in durations.predict_trip_duration(trips, "2021-07-01").collect()}
    assert got == {(1, None, 10.0), (None, 5.0, 40.0)}
    assert {r.predicted_duration for r in durations.predict_trip_duration(trips, "2020-01-01").collect()} == {0.0}
