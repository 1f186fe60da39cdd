"""Forecast of daily taxi pickups per zone."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.sources.tables import read_feed, read_zones


def daily_pickups(trips: Mapping[str, DataFrame], first: F.Column, last: F.Column) -> DataFrame:
    """Trips per pickup location and day of a period, repeated and re-delivered rows counted once."""
    once = []
    for name, raw in trips.items():
        f = feeds.feed(name)
        period = (F.col(f.pickup) >= first.cast("timestamp_ntz")) & (F.col(f.pickup) < F.date_add(last, 1).cast("timestamp_ntz"))
        once.append(raw.filter(period).select(*f.fingerprint_columns).distinct()
                    .select(F.col(f.pickup_location).alias("locationid"), F.col(f.pickup).cast("date").alias("day")))
    return reduce(DataFrame.unionByName, once).groupBy("locationid", "day").agg(F.count(F.lit(1)).alias("trips"))


def forecast_zone_demand(trips: Mapping[str, DataFrame], zones: DataFrame, start: str = "2021-12-01", days: int = 31,
                         weeks: int = 8) -> DataFrame:
    """Every zone and day from ``start`` on with its actual trips, a naive forecast and a forecast.

    The naive forecast repeats the last week.  The forecast is half way between
    the zone's mean for that weekday and its mean for any day, over the
    ``weeks`` before ``start``: the second steadies zones with few trips.
    """
    first = F.lit(start).cast("date")
    daily = daily_pickups(trips, F.date_sub(first, 7 * weeks), F.date_add(first, days - 1))
    past = daily.filter(F.col("day") < first)
    weekday = past.groupBy("locationid", F.dayofweek("day").alias("weekday")).agg((F.sum("trips") / weeks).alias("on_weekday"))
    level = past.groupBy("locationid").agg((F.sum("trips") / (7 * weeks)).alias("on_any_day"))
    week_before = F.date_add(first, F.pmod(F.date_diff("pickup_date", first), F.lit(7)) - 7)
    grid = (zones.filter("locationid IS NOT NULL").select("locationid").distinct()
            .withColumn("pickup_date", F.explode(F.sequence(first, F.date_add(first, days - 1))))
            .withColumns({"week_before": week_before, "weekday": F.dayofweek("pickup_date")}))

    def or_none(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0))

    return (grid.join(daily.select("locationid", F.col("day").alias("pickup_date"), F.col("trips").alias("actual")),
                      ["locationid", "pickup_date"], "left")
            .join(past.select("locationid", F.col("day").alias("week_before"), F.col("trips").alias("naive")),
                  ["locationid", "week_before"], "left")
            .join(weekday, ["locationid", "weekday"], "left").join(level, "locationid", "left")
            .select("locationid", "pickup_date", or_none("actual").cast("long").alias("actual_trips"),
                    or_none("naive").cast("long").alias("naive_trips"),
                    ((or_none("on_weekday") + or_none("on_any_day")) / 2).cast("double").alias("predicted_trips")))


def run_forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pickups per zone forecast for December 2021, beside actual trips and last week's."""
    return forecast_zone_demand({name: read_feed(spark, data_dir, name) for name in ("green", "yellow")}, read_zones(spark, data_dir))
