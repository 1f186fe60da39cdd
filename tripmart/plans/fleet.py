"""Fleet questions: trips under way at once, waits for the next fare, rides that could have been shared.

Each job splits its work by day before it orders anything, so a zone or route
with a third of all trips is spread over as many tasks as it has days.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import feeds
from tripmart.operators.relational import union_tagged
from tripmart.sources.tables import read_feed, read_zones


# Raw trips for each task: tasks grow in number with the input, not in memory.
TRIPS_PER_TASK = 500_000


def _tasks(*raw: DataFrame) -> int:
    """Number of tasks over which the trips of some feeds are dealt out."""
    return max(1, math.ceil(sum(df.count() for df in raw) / TRIPS_PER_TASK))


def distinct_trips(raw: DataFrame, feed: feeds.Feed) -> DataFrame:
    """One row per trip of a feed, under common column names; a missing text counts as empty."""
    vendor = F.col(feed.vendor)
    if feed.schema[feed.vendor].dataType == T.StringType():
        vendor = F.coalesce(vendor, F.lit(""))
    trips = raw.select(
        vendor.alias("vendor"), F.col(feed.pickup).alias("pickup"), F.col(feed.dropoff).alias("dropoff"),
        F.col(feed.pickup_location).cast("int").alias("pickup_locationid"),
        F.col(feed.dropoff_location).cast("int").alias("dropoff_locationid"))
    return trips.repartition(_tasks(raw), *trips.columns).distinct()


def _trips(feeds_raw: Mapping[str, DataFrame]) -> DataFrame:
    return union_tagged({name: distinct_trips(raw, feeds.feed(name)).drop("vendor") for name, raw in feeds_raw.items()})


def _minutes(minutes: float) -> Column:
    return F.make_dt_interval(secs=F.lit(minutes * 60).cast("decimal(18,6)"))


def peak_trips_underway(feeds_raw: Mapping[str, DataFrame], longest_hours: float = 24) -> DataFrame:
    """Per service and day, the greatest number of trips under way at one instant, and the first such instant.

    A trip counts from its pickup until just before its dropoff, on every day
    that it touches.  Trips without both times, that end no later than they
    start, or that last longer than ``longest_hours`` are left out.  Starts and
    ends are added up per instant before they are put in order, so a day takes
    no more memory than its different instants.
    """
    tasks = 2 * _tasks(*feeds_raw.values())  # a trip makes two changes
    trips = _trips(feeds_raw).filter(
        (F.col("dropoff") > F.col("pickup")) & (F.col("dropoff") - F.col("pickup") <= _minutes(60 * longest_hours)))
    last_day = F.to_date(F.col("dropoff") - F.expr("INTERVAL '0.000001' SECOND"))
    days = trips.withColumn("trip_date", F.explode(F.sequence(F.to_date("pickup"), last_day)))
    midnight, next_midnight = F.col("trip_date").cast("timestamp_ntz"), F.date_add("trip_date", 1).cast("timestamp_ntz")
    start = F.struct(F.greatest("pickup", midnight).alias("at"), F.lit(1).alias("change"))
    end = F.struct(F.when(F.col("dropoff") < next_midnight, F.col("dropoff")).alias("at"), F.lit(-1).alias("change"))
    changes = days.select("service_type", "trip_date", F.inline(F.array(start, end))).filter("at IS NOT NULL")
    instants = (changes.repartition(tasks, "service_type", "trip_date", "at")
                .groupBy("service_type", "trip_date", "at").agg(F.sum("change").alias("change"))
                .repartition(tasks, "service_type", "trip_date"))
    so_far = Window.partitionBy("service_type", "trip_date").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    underway = instants.select("service_type", "trip_date", "at", F.sum("change").over(so_far).alias("trips"))
    best = F.min(F.struct((-F.col("trips")).alias("minus"), "at"))
    return (underway.groupBy("service_type", "trip_date").agg(best.alias("best"))
            .select("service_type", "trip_date", (-F.col("best.minus")).alias("peak_trips"), F.col("best.at").alias("peak_at")))


def next_fare_wait(feeds_raw: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Per service, zone and hour, the median minutes from a dropoff to the next pickup in that zone.

    A pickup at the very instant of the dropoff doesn't count; a dropoff that no
    pickup follows counts in ``dropoffs`` only.  The next pickup is looked up
    within the day first.  Only where the day has none left does it come from a
    later day, found among one row per zone and day.
    """
    trips = _trips(feeds_raw)
    event = lambda zone, at, kept: F.struct(F.col(zone).alias("locationid"), F.col(at).alias("at"), kept.alias("dropoff"))
    ended = F.coalesce(F.col("dropoff") > F.col("pickup"), F.lit(False))
    events = trips.select("service_type", F.inline(F.array(
        event("pickup_locationid", "pickup", F.lit(0)),
        event("dropoff_locationid", "dropoff", F.when(ended, 1))))).filter(
            "locationid IS NOT NULL AND at IS NOT NULL AND dropoff IS NOT NULL")
    instants = events.groupBy("service_type", "locationid", F.to_date("at").alias("day"), "at").agg(
        F.sum("dropoff").alias("dropoffs"), F.max(F.when(F.col("dropoff") == 0, F.col("at"))).alias("picked"))
    zone_day = ["service_type", "locationid", "day"]
    later_today = Window.partitionBy(*zone_day).orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy("service_type", "locationid").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = instants.groupBy(*zone_day).agg(F.min("picked").alias("first")).select(
        *zone_day, F.min("first").over(later_days).alias("another_day"))
    waits = (instants.withColumn("today", F.min("picked").over(later_today)).filter("dropoffs > 0")
             .join(days, zone_day)
             .select("service_type", "locationid", F.hour("at").alias("dropoff_hour"), "dropoffs",
                     (F.timestamp_diff("MICROSECOND", F.col("at"), F.coalesce("today", "another_day")) / 6e7).alias("minutes")))
    medians = waits.groupBy("service_type", "locationid", "dropoff_hour").agg(
        F.sum("dropoffs").alias("dropoffs"), F.percentile("minutes", F.lit(0.5), F.col("dropoffs")).alias("median_wait_minutes"))
    return medians.join(zones.select("locationid", "zone"), "locationid").select(
        "service_type", "locationid", "zone", "dropoff_hour", "dropoffs", "median_wait_minutes")


def shared_ride_potential(feeds_raw: Mapping[str, DataFrame], zones: DataFrame, gap_minutes: float = 5) -> DataFrame:
    """Per route, its trips and the most pairs of them that could have shared a cab.

    Two trips can share if they were picked up at most ``gap_minutes`` apart; no
    trip is in two pairs.  Put in order of pickup, trips fall into runs in which
    each follows the one before within the gap.  Neighbours in a run can pair up
    and no pair spans two runs, so a run of n trips gives n / 2 pairs, rounded
    down.  Runs are found per day and then joined across midnight: these are few,
    since more than the gap lies between two runs.
    """
    route, gap = ["pickup_locationid", "dropoff_locationid"], _minutes(gap_minutes)
    instants = _trips(feeds_raw).dropna(subset=["pickup", *route]).groupBy(*route, F.to_date("pickup").alias("day"), "pickup").agg(
        F.count(F.lit(1)).alias("trips"))

    def runs(rows: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(first)
        starts = F.coalesce(F.col(first) > F.lag(last).over(order) + gap, F.lit(True))
        numbered = rows.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(order))
        return numbered.groupBy(*keys, "run").agg(
            F.min(first).alias("first"), F.max(last).alias("last"), F.sum("trips").alias("trips"))

    whole = runs(runs(instants, [*route, "day"], "pickup", "pickup"), route, "first", "last")
    pairs = whole.groupBy(*route).agg(F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).alias("shared_pairs"))
    named = lambda end: zones.select(F.col("locationid").alias(f"{end}_locationid"), F.col("zone").alias(f"{end}_zone"))
    return pairs.join(named("pickup"), "pickup_locationid", "left").join(named("dropoff"), "dropoff_locationid", "left").select(
        *route, "pickup_zone", "dropoff_zone", "trips", "shared_pairs")


def _read(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_feed(spark, data_dir, name) for name in names}


def run_peak_trips_underway(spark: SparkSession, data_dir: str, longest_hours: float = 24) -> DataFrame:
    """Daily peak of trips under way for each of the four services."""
    return peak_trips_underway(_read(spark, data_dir, *feeds.FEEDS), longest_hours)


def run_next_fare_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median wait for the next taxi fare per zone and hour of dropoff."""
    return next_fare_wait(_read(spark, data_dir, "yellow", "green"), read_zones(spark, data_dir))


def run_shared_ride_potential(spark: SparkSession, data_dir: str, gap_minutes: float = 5) -> DataFrame:
    """Taxi trips per route that could have been paired."""
    return shared_ride_potential(_read(spark, data_dir, "yellow", "green"), read_zones(spark, data_dir), gap_minutes)
