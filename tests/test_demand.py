"""Forecast of daily pickups: counts against DuckDB, error against the naive forecast, no look ahead."""

from __future__ import annotations

from pyspark.sql import functions as F

from tripmart.plans import demand
from tripmart.sources.tables import read_feed, read_zones

COUNTS_SQL = """
    WITH t AS (
      SELECT PULocationID AS id, CAST(p AS DATE) AS day FROM (
        SELECT DISTINCT VendorID, lpep_pickup_datetime AS p, lpep_dropoff_datetime, PULocationID, DOLocationID FROM green_trips)
      UNION ALL SELECT PULocationID, CAST(p AS DATE) FROM (
        SELECT DISTINCT VendorID, tpep_pickup_datetime AS p, tpep_dropoff_datetime, PULocationID, DOLocationID FROM yellow_trips)),
    n AS (SELECT id, day, count(*) AS trips FROM t GROUP BY 1, 2),
    g AS (SELECT DISTINCT locationid, CAST(d AS DATE) AS day
          FROM taxi_zones, range(DATE '2021-12-01', DATE '2022-01-01', INTERVAL 1 DAY) r(d))
    SELECT locationid, g.day, coalesce(a.trips, 0), coalesce(b.trips, 0) FROM g
    LEFT JOIN n a ON a.id = locationid AND a.day = g.day
    LEFT JOIN n b ON b.id = locationid AND b.day BETWEEN DATE '2021-11-24' AND DATE '2021-11-30'
      AND dayofweek(b.day) = dayofweek(g.day)"""


def test_counts_and_error(spark, sf_small, duck_small):
    rows = demand.run_forecast_zone_demand(spark, sf_small).collect()
    assert sorted((r.locationid, r.pickup_date, r.actual_trips, r.naive_trips) for r in rows) == sorted(
        duck_small.sql(COUNTS_SQL).fetchall())
    assert min(r.predicted_trips for r in rows) >= 0
    assert sum((r.predicted_trips - r.actual_trips) ** 2 for r in rows) < 0.8 * sum(
        (r.naive_trips - r.actual_trips) ** 2 for r in rows)


def test_later_trips_do_not_change_the_forecast(spark, sf_tiny):
    trips = {name: read_feed(spark, sf_tiny, name) for name in ("green", "yellow")}
    past = {"green": trips["green"].filter(F.col("lpep_pickup_datetime") < "2021-12-01"),
            "yellow": trips["yellow"].filter(F.col("tpep_pickup_datetime") < "2021-12-01")}
    known, blind = (demand.forecast_zone_demand(t, read_zones(spark, sf_tiny)).select("locationid", "pickup_date", "predicted_trips")
                    for t in (trips, past))
    assert known.count() == 265 * 31 and sorted(known.collect()) == sorted(blind.collect())
