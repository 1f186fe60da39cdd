"""Approximate aggregates for scale: distinct counts by HyperLogLog++ and quantile sketches.

Both are mergeable sketches: each task summarises its rows and only the small
sketches are shuffled, so a hot file or route costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.functions.columns import trip_seconds
from tripmart.plans.warehouse import fact_fhv_plan
from tripmart.sources.tables import read_feed


def approx_distinct_trips(trips: DataFrame, feed: feeds.Feed, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct fingerprint tuples per source file (NULL counts as a value)."""
    key = F.struct(*[F.col(c) for c in feed.fingerprint_columns])
    return trips.groupBy("filename").agg(F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_trips"))


def approx_route_duration_quantiles(fhv_fact: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Exact trip count and approximate p50 / p90 duration (seconds) per route and month.

    ``percentile_approx`` returns values that occur in the group with rank
    error at most 1 / ``accuracy`` of the group size.
    """
    d = fhv_fact.withColumn("duration", trip_seconds("pickup_datetime", "dropoff_datetime"))
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (d.groupBy("pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid")
            .agg(F.count(F.lit(1)).alias("num_obs"), q.alias("__q"))
            .select("pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid", "num_obs",
                    F.col("__q")[0].cast("bigint").alias("approx_p50"),
                    F.col("__q")[1].cast("bigint").alias("approx_p90")))


def run_approx_distinct_trips(spark: SparkSession, data_dir: str, rsd: float = 0.05) -> DataFrame:
    """Approximate distinct yellow trips per monthly file."""
    return approx_distinct_trips(read_feed(spark, data_dir, feeds.YELLOW), feeds.YELLOW, rsd)


def run_approx_route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate route duration quantiles of for-hire trips per month."""
    return approx_route_duration_quantiles(fact_fhv_plan(spark, data_dir))
