"""Trip durations predicted from past trips: medians of the route, else of the distance and hour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.sources.tables import read_feed

# Groups whose median is tried in turn, the narrowest first.
LEVELS = (("PULocationID", "DOLocationID"), ("mile", "hour"), ("mile",))


def _minutes(feed: feeds.Feed) -> Column:
    return F.timestamp_diff("MICROSECOND", F.col(feed.pickup), F.col(feed.dropoff)) / 6e7


def _with_groups(trips: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Adds the whole miles (30 and more are one group, negative ones none) and the pickup hour."""
    miles = F.when(F.col("trip_distance") >= 0, F.floor(F.least(F.col("trip_distance"), F.lit(30.0))))
    return trips.withColumn("mile", miles).withColumn("hour", F.hour(feed.pickup))


@dataclass(frozen=True)
class DurationModel:
    """Median minutes per group of each level, and of all trips."""

    levels: list[DataFrame]
    overall: float

    def predict(self, trips: DataFrame, feed: feeds.Feed = feeds.GREEN) -> DataFrame:
        """``trips`` with ``predicted_duration`` in minutes: that of the first level that knows the trip's group."""
        rows = _with_groups(trips, feed)
        for i, (keys, medians) in enumerate(zip(LEVELS, self.levels)):
            rows = rows.join(medians.withColumnRenamed("minutes", f"minutes_{i}"), list(keys), "left")
        found = F.coalesce(*[F.col(f"minutes_{i}") for i in range(len(LEVELS))], F.lit(self.overall))
        return rows.select(*trips.columns, found.alias("predicted_duration"))


def train_duration_model(trips: DataFrame, feed: feeds.Feed = feeds.GREEN, least_trips: int = 50) -> DurationModel:
    """Learn from trips that end after they start.

    A group with fewer than ``least_trips`` is left to the next level.  Medians
    need no cut-off for dropoffs recorded days late.  Without any trip to learn
    from, 0 minutes are predicted.
    """
    past = _with_groups(trips, feed).withColumn("minutes", _minutes(feed)).filter("minutes > 0")
    median = F.percentile("minutes", F.lit(0.5)).alias("minutes")
    levels = [past.dropna(subset=list(keys)).groupBy(*keys).agg(median, F.count(F.lit(1)).alias("n"))
              .filter(F.col("n") >= least_trips).drop("n") for keys in LEVELS]
    return DurationModel(levels, past.agg(median).first()[0] or 0.0)


def predict_trip_duration(trips: DataFrame, start: str, feed: feeds.Feed = feeds.GREEN) -> DataFrame:
    """Every trip picked up from ``start`` on, with its actual minutes and those predicted from trips before ``start``."""
    first = F.lit(start).cast("timestamp_ntz")
    model = train_duration_model(trips.filter(F.col(feed.pickup) < first), feed)
    inputs = [feed.vendor, feed.pickup, feed.pickup_location, feed.dropoff_location, "trip_distance"]
    later = trips.filter(F.col(feed.pickup) >= first).select(*inputs, _minutes(feed).alias("actual_duration"))
    return model.predict(later, feed)


def run_predict_trip_duration(spark: SparkSession, data_dir: str, start: str = "2021-07-01") -> DataFrame:
    """Green trips from ``start`` on with actual and predicted minutes."""
    return predict_trip_duration(read_feed(spark, data_dir, feeds.GREEN), start)
