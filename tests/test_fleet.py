"""Fleet jobs and file profiles: against DuckDB, and against brute force on small made-up trips."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import pytest

from tests.oracle import assert_same
from tripmart import feeds
from tripmart.plans import fleet, fleet_sql, profiles
from tripmart.sources.tables import read_feed

CASES = [
    ("peak_trips_underway", fleet.run_peak_trips_underway, fleet_sql.PEAK_TRIPS_UNDERWAY_SQL),
    ("next_fare_wait", fleet.run_next_fare_wait, fleet_sql.NEXT_FARE_WAIT_SQL),
    ("shared_ride_potential", fleet.run_shared_ride_potential, fleet_sql.SHARED_RIDE_POTENTIAL_SQL),
    ("profile_trip_files", profiles.run_profile_trip_files, profiles.PROFILE_TRIP_FILES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, name, job, sql):
    assert assert_same(job(spark, sf_small), duck_small, sql) > 0


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, job, sql):
    assert_same(job(spark, odd_dir), duck_odd, sql)


NOON = dt.datetime(2020, 5, 1, 12)


def made_up_trips(spark, times, zones=(1, 2)):
    """Green trips made up for a test from (pickup, dropoff) in minutes after noon."""
    minute = lambda m: None if m is None else NOON + dt.timedelta(minutes=m)
    rows = [(i, minute(a), minute(b), *zones) for i, (a, b) in enumerate(times)]
    schema = "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, PULocationID int, DOLocationID int"
    return {"green": spark.createDataFrame(rows, schema)}


def most_pairs(times, gap):
    """The most disjoint pairs at most ``gap`` apart, by trying for each trip to leave it out or to pair it with any other."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    pairs = [1 + most_pairs(rest[:i] + rest[i + 1:], gap) for i, t in enumerate(rest) if abs(t - first) <= gap]
    return max([most_pairs(rest, gap), *pairs])


def test_shared_pairs_equal_brute_force(spark):
    zones = spark.createDataFrame([(1, "A")], "locationid int, zone string")
    rng = random.Random(4)
    for gap in (0, 3, 5):
        # Some of these trips leave before and some after midnight.
        times = [rng.randrange(700, 740) for _ in range(9)]
        row = fleet.shared_ride_potential(made_up_trips(spark, [(t, None) for t in times]), zones, gap).first()
        assert (row.trips, row.shared_pairs, row.pickup_zone, row.dropoff_zone) == (9, most_pairs(times, gap), "A", None)


def test_peak_over_midnight_and_at_a_change_of_passengers(spark):
    # The first trip ends as the second starts; the third runs past midnight; the last two never count.
    trips = made_up_trips(spark, [(0, 10), (10, 20), (700, 730), (705, 720), (5, 5), (0, 1441)])
    got = {r.trip_date.day: (r.peak_trips, r.peak_at) for r in fleet.peak_trips_underway(trips).collect()}
    assert got == {1: (2, NOON + dt.timedelta(minutes=705)), 2: (1, NOON + dt.timedelta(hours=12))}


def test_wait_reaches_into_later_days(spark):
    zones = spark.createDataFrame([(1, "A")], "locationid int, zone string")
    # A pickup at the instant of the first dropoff doesn't count; the next comes two days later.
    trips = made_up_trips(spark, [(0, 10), (10, None), (2890, 2900)], zones=(1, 1))
    got = {(r.dropoff_hour, r.dropoffs, r.median_wait_minutes) for r in fleet.next_fare_wait(trips, zones).collect()}
    assert got == {(12, 2, 2880.0)}


def test_empty_feeds_give_no_rows(spark):
    empty = {name: spark.createDataFrame([], f.schema_with_filename) for name, f in feeds.FEEDS.items()}
    zones = spark.createDataFrame([], feeds.ZONES_SCHEMA)
    for result in (fleet.peak_trips_underway(empty), fleet.next_fare_wait(empty, zones), fleet.shared_ride_potential(empty, zones),
                   profiles.profile_trip_files(empty)):
        assert result.count() == 0


def test_more_trips_go_to_more_tasks(spark, sf_small, monkeypatch):
    whole = sorted(fleet.run_peak_trips_underway(spark, sf_small).collect())
    monkeypatch.setattr(fleet, "TRIPS_PER_TASK", 5_000)
    spread = fleet.run_peak_trips_underway(spark, sf_small)
    trips = sum(read_feed(spark, sf_small, name).count() for name in feeds.FEEDS)
    tasks = 2 * math.ceil(trips / 5_000)
    assert len(re.findall(rf", {tasks}\), REPARTITION_BY_NUM", spread._jdf.queryExecution().executedPlan().toString())) == 2
    assert sorted(spread.collect()) == whole
