"""Fact tables and reporting marts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart import feeds
from tripmart.functions import columns as C
from tripmart.operators.relational import (attach_zones, deduplicate, known_zones,
                                           percentiles_by, union_common_columns, union_tagged)
from tripmart.plans.staging import STAGING_COLUMNS

PERCENTILES = [0.5, 0.9, 0.95, 0.97]
PERCENTILE_NAMES = ["p50", "p90", "p95", "p97"]

FACT_TRIP_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "pickup_year", "pickup_quarter", "pickup_month", "store_and_fwd_flag",
    "passenger_count", "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax",
    "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount",
    "payment_type", "payment_type_description",
]

# What the marts on stored taxi facts read: a few narrow columns of each trip.
FARE_COLUMNS = [
    "service_type", "pickup_borough", "pickup_datetime", "pickup_year", "pickup_quarter", "pickup_month",
    "trip_distance", "fare_amount", "total_amount", "payment_type_description",
]

FACT_FHV_COLUMNS = [
    "tripid", "dispatching_base_num", "service_type", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone",
    "affiliated_base_number", "pickup_datetime", "dropoff_datetime", "pickup_year",
    "pickup_quarter", "pickup_month", "sr_flag",
]


def _calendar(df: DataFrame, ts: str = "pickup_datetime") -> DataFrame:
    return df.withColumns({
        "pickup_year": F.year(ts),
        "pickup_quarter": C.quarter_label(ts),
        "pickup_month": F.month(ts),
    })


def fact_trips(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Green and yellow staged trips with known zones at both ends and calendar columns."""
    both = union_tagged({"Green": green_staged.select(*STAGING_COLUMNS),
                         "Yellow": yellow_staged.select(*STAGING_COLUMNS)})
    return _calendar(attach_zones(both, zones)).select(*FACT_TRIP_COLUMNS)


def fact_fhv_trips(fhv_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged for-hire trips with known zones at both ends, one row per trip id.

    Rows sharing a trip id share its location ids, so deduplicating before the
    zone lookup gives the same rows as after it while shuffling fewer columns.
    """
    one = deduplicate(fhv_staged, ["tripid"])
    tagged = one.withColumn("service_type", F.lit("fhv"))
    return _calendar(attach_zones(tagged, zones)).select(*FACT_FHV_COLUMNS)


_REVENUE_SUMS = [
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_ehail_fee", "ehail_fee"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
]


def exact_mean(c: str) -> F.Column:
    """Mean as a double from the exact sum (decimal averages keep only six places)."""
    return (F.sum(c).cast("double") / F.count(c)).cast("double")


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service, trip count and means."""
    keyed = fact.withColumn("revenue_month", C.truncate_month("pickup_datetime"))
    return keyed.groupBy("pickup_zone", "revenue_month", "service_type").agg(
        *[F.sum(src).cast("decimal(28,2)").alias(name) for name, src in _REVENUE_SUMS],
        F.count(F.lit(1)).alias("total_monthly_trips"),
        exact_mean("passenger_count").alias("avg_monthly_passenger_count"),
        exact_mean("trip_distance").alias("avg_monthly_trip_distance"),
    )


def quarterly_revenue(fact: DataFrame, first_year: int = 2019, last_year: int = 2020) -> DataFrame:
    """Total revenue per year, quarter and service, with the same quarter of the previous year present."""
    q = (fact.filter(F.col("pickup_year").between(first_year, last_year))
         .groupBy("pickup_year", "pickup_quarter", "service_type")
         .agg(F.sum("total_amount").cast("decimal(28,2)").alias("quarterly_revenue"))
         .withColumn("year_quarter", F.concat(F.col("pickup_year").cast("string"), F.lit("_"),
                                              F.col("pickup_quarter"))))
    w = Window.partitionBy("service_type", "pickup_quarter").orderBy("pickup_year")
    return q.select(
        "pickup_year", "pickup_quarter", "year_quarter", "service_type", "quarterly_revenue",
        F.lag("quarterly_revenue").over(w).alias("last_quarterly_revenue"),
        F.lag("year_quarter").over(w).alias("last_quarterly_revenue_year_quarter"),
    )


def quarterly_growth(quarterly: DataFrame) -> DataFrame:
    """Adds the year-over-year growth fraction; sorted by service, then growth."""
    return (quarterly
            .withColumn("percent_change", C.safe_growth("quarterly_revenue", "last_quarterly_revenue"))
            .orderBy(F.col("service_type").asc_nulls_last(), F.col("percent_change").asc_nulls_first(),
                     F.col("pickup_year").asc(), F.col("pickup_quarter").asc()))


def monthly_fare_percentiles(fact: DataFrame, first_year: int = 2019, last_year: int = 2020) -> DataFrame:
    """Fare distribution of valid cash and card trips per year, month and service."""
    valid = fact.filter(
        (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
        & F.lower(F.col("payment_type_description")).isin("cash", "credit card")
        & F.col("pickup_year").between(first_year, last_year)
    ).withColumn("fare", F.col("fare_amount").cast("double"))
    out = percentiles_by(
        valid, ["pickup_year", "pickup_month", "service_type"], "fare", PERCENTILES, PERCENTILE_NAMES,
        extra=[F.min("fare").alias("min_fare_amount"), exact_mean("fare_amount").alias("avg_fare_amount"),
               F.max("fare").alias("max_fare_amount")],
    )
    return out.select("pickup_year", "pickup_month", "service_type", "min_fare_amount",
                      "avg_fare_amount", *PERCENTILE_NAMES, "max_fare_amount")


def fare_percentiles_for_month(percentiles: DataFrame, year: int = 2020, month: int = 4) -> DataFrame:
    return (percentiles.filter((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
            .orderBy("service_type"))


def route_duration_percentiles(fhv_fact: DataFrame) -> DataFrame:
    """Trip duration distribution in seconds per year, month and route (grouped by ids, shown by name)."""
    d = fhv_fact.withColumn("duration", C.trip_seconds("pickup_datetime", "dropoff_datetime"))
    keys = ["pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid",
            "pickup_zone", "dropoff_zone"]
    out = percentiles_by(
        d, keys, F.col("duration").cast("double"), PERCENTILES, PERCENTILE_NAMES,
        extra=[F.count(F.lit(1)).alias("num_obs"),
               F.min("duration").alias("min_trip_duration_sec"),
               exact_mean("duration").alias("avg_trip_duration_sec"),
               F.max("duration").alias("max_trip_duration_sec")],
    )
    return out.select("pickup_year", "pickup_month", "pickup_zone", "dropoff_zone", "num_obs",
                      "min_trip_duration_sec", "avg_trip_duration_sec", *PERCENTILE_NAMES,
                      "max_trip_duration_sec")


def nth_slowest_route(route_percentiles: DataFrame, year: int, month: int,
                      pickup_zones: Sequence[str] | None = None, n: int = 2) -> DataFrame:
    """Per chosen pickup zone (every zone when None), the route whose p90 ranks n-th highest that month.

    Groups are one month of one pickup zone, bounded by the number of dropoff
    zones, so the window never holds more than a few hundred rows.
    """
    chosen = route_percentiles.filter((F.col("pickup_year") == year) & (F.col("pickup_month") == month))
    if pickup_zones is not None:
        chosen = chosen.filter(F.col("pickup_zone").isin(list(pickup_zones)))
    w = Window.partitionBy("pickup_year", "pickup_month", "pickup_zone").orderBy(
        F.col("p90").desc_nulls_last(), F.col("dropoff_zone").asc_nulls_last(), F.col("num_obs").desc())
    return (chosen.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == n)
            .drop("__rank"))


_REPORT_SUMS = [
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
    ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
]


def common_trip_columns(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Raw green and yellow rows with pickup/dropoff renamed, common columns only, tagged lower-case."""
    g = (green_raw.withColumnRenamed(feeds.GREEN.pickup, "pickup_datetime")
         .withColumnRenamed(feeds.GREEN.dropoff, "dropoff_datetime"))
    y = (yellow_raw.withColumnRenamed(feeds.YELLOW.pickup, "pickup_datetime")
         .withColumnRenamed(feeds.YELLOW.dropoff, "dropoff_datetime"))
    return union_common_columns({"green": g, "yellow": y})


def monthly_revenue_report(green_raw: DataFrame, yellow_raw: DataFrame) -> DataFrame:
    """Monthly sums per pickup location id and service over raw trips (no dedup, no zone join)."""
    trips = common_trip_columns(green_raw, yellow_raw)
    return (trips.groupBy(F.col("PULocationID").alias("revenue_zone"),
                          C.truncate_month("pickup_datetime").alias("revenue_month"), "service_type")
            .agg(*[F.sum(src).alias(name) for name, src in _REPORT_SUMS],
                 F.avg("passenger_count").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").alias("avg_monthly_trip_distance")))


def hourly_zone_revenue(raw: DataFrame, feed: str = "green", since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Revenue and trip count per pickup hour and pickup location id, from ``since`` on."""
    f = feeds.feed(feed)
    return (raw.filter(F.col(f.pickup) >= F.lit(since).cast("timestamp_ntz"))
            .groupBy(C.truncate_hour(f.pickup).alias("hour"), F.col(f.pickup_location).alias("zone"))
            .agg(F.sum("total_amount").alias("amount"), F.count(F.lit(1)).alias("number_records")))


def hourly_revenue_by_service(green_hourly: DataFrame, yellow_hourly: DataFrame,
                              zones: DataFrame) -> DataFrame:
    """Green and yellow hourly revenue side by side (full outer join), with zone names."""
    g = green_hourly.select("hour", "zone", F.col("amount").alias("green_amount"),
                            F.col("number_records").alias("green_number_records"))
    y = yellow_hourly.select("hour", "zone", F.col("amount").alias("yellow_amount"),
                             F.col("number_records").alias("yellow_number_records"))
    joined = g.join(y, ["hour", "zone"], "full_outer")
    z = zones.select(F.col("locationid").alias("zone"),
                                       F.col("zone").alias("zone_name"), "borough", "service_zone")
    return joined.join(z, "zone", "inner").select(
        "hour", F.col("zone").alias("zone_id"), "green_amount", "green_number_records",
        "yellow_amount", "yellow_number_records", "zone_name", "borough", "service_zone")


def hourly_revenue_by_borough(fact: DataFrame) -> DataFrame:
    """Revenue and trips per pickup hour, pickup borough and service, for capacity planning.

    A plain hash aggregate over the fact table: each task combines its rows
    first, so a busy borough-hour costs no more than a quiet one.
    """
    return (fact.groupBy(C.truncate_hour("pickup_datetime").alias("hour"), "pickup_borough", "service_type")
            .agg(F.sum("total_amount").cast("decimal(28,2)").alias("revenue"),
                 F.count(F.lit(1)).alias("trips")))


def service_market_share(trips: Mapping[str, DataFrame], zones: DataFrame) -> DataFrame:
    """Trips per month, pickup location and service, with the service's share of all trips there.

    Repeated and re-delivered rows count once.  Trips without a pickup time or
    location form groups of their own; locations missing from ``zones`` have no names.
    """
    counted = []
    for name, raw in trips.items():
        f = feeds.feed(name)
        operator = F.coalesce(f.vendor, F.lit("")) if isinstance(raw.schema[f.vendor].dataType, StringType) else F.col(f.vendor)
        once = raw.select(operator.alias("operator"), F.col(f.pickup).alias("pickup"), F.col(f.dropoff).alias("dropoff"),
                          F.col(f.pickup_location).cast("long").alias("pickup_locationid"),
                          F.col(f.dropoff_location).alias("to")).distinct()
        counted.append(once.groupBy(C.truncate_month("pickup").alias("pickup_month"), "pickup_locationid")
                       .agg(F.count(F.lit(1)).alias("trips")).withColumn("service_type", F.lit(name)))
    # At most one row per service and group is left here.
    everyone = F.sum("trips").over(Window.partitionBy("pickup_month", "pickup_locationid"))
    shares = reduce(DataFrame.unionByName, counted).withColumn("share", F.col("trips") / everyone)
    names = zones.select(F.col("locationid").cast("long").alias("pickup_locationid"),
                         F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone"))
    return shares.join(names, "pickup_locationid", "left").select(
        "pickup_month", "pickup_locationid", "pickup_borough", "pickup_zone", "service_type", "trips", "share")


RECONCILED_COUNTS = ["raw_trips", "without_vendor", "repeated", "unknown_zone", "fact_rows", "mart_trips"]


def reconciliation(raw: Mapping[str, DataFrame], staged: Mapping[str, DataFrame], zones: DataFrame, fact: DataFrame,
                   revenue: DataFrame) -> DataFrame:
    """Where the raw trips of each service and month went, counted at every step on its own.

    ``raw`` and ``staged`` are keyed by service type.  A month balances if raw
    trips equal those without a vendor, repeated, at unknown zones and in the fact
    table together, and if the mart holds as many trips and as much revenue as the facts.
    """
    steps = []
    for service, trips in raw.items():
        f = feeds.feed(service.lower())
        known = F.col(f.vendor).isNotNull()
        steps.append(trips.groupBy(f.vendor, f.pickup).agg(F.count(F.lit(1)).alias("n"))
                     .groupBy(C.truncate_month(f.pickup).alias("pickup_month"))
                     .agg(F.sum("n").alias("raw_trips"), F.sum(F.when(~known, F.col("n"))).alias("without_vendor"),
                          F.sum(F.when(known, F.col("n") - 1)).alias("repeated"))
                     .withColumn("service_type", F.lit(service)))
    ids = known_zones(zones).select("locationid")
    for service, trips in staged.items():
        ends = (trips.join(ids.select(F.col("locationid").alias("from")), F.col("pickup_locationid") == F.col("from"), "left")
                .join(ids.select(F.col("locationid").alias("to")), F.col("dropoff_locationid") == F.col("to"), "left"))
        steps.append(ends.filter(F.col("from").isNull() | F.col("to").isNull())
                     .groupBy(C.truncate_month("pickup_datetime").alias("pickup_month"))
                     .agg(F.count(F.lit(1)).alias("unknown_zone")).withColumn("service_type", F.lit(service)))
    steps.append(fact.groupBy("service_type", C.truncate_month("pickup_datetime").alias("pickup_month"))
                 .agg(F.count(F.lit(1)).alias("fact_rows"), F.sum("total_amount").alias("fact_revenue")))
    steps.append(revenue.groupBy("service_type", F.col("revenue_month").alias("pickup_month"))
                 .agg(F.sum("total_monthly_trips").alias("mart_trips"),
                      F.sum("revenue_monthly_total_amount").alias("mart_revenue")))
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), steps)
    return every.groupBy("service_type", "pickup_month").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in RECONCILED_COUNTS],
        *[F.sum(c).cast("decimal(28,2)").alias(c) for c in ("fact_revenue", "mart_revenue")])
