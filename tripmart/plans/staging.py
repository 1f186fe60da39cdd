"""Staging models: cleaned, typed and keyed trips, and the zone dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.functions import columns as C
from tripmart.operators.relational import deduplicate

STAGING_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

_MONEY_COLUMNS = ["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "ehail_fee", "improvement_surcharge", "total_amount"]


def _stage_taxi(raw: DataFrame, feed: feeds.Feed, trip_type=None, ehail_fee=None) -> DataFrame:
    keys = [feed.vendor, feed.pickup]
    wanted = [c for c in feed.column_names if c in raw.columns]
    kept = raw.select(*wanted).filter(F.col(feed.vendor).isNotNull())
    one = deduplicate(kept, keys)
    cols = {
        "tripid": C.surrogate_key(C.key_columns(one, keys)),
        "vendorid": F.col(feed.vendor).try_cast("int"),
        "ratecodeid": F.col("RatecodeID").try_cast("int"),
        "pickup_locationid": F.col(feed.pickup_location).try_cast("int"),
        "dropoff_locationid": F.col(feed.dropoff_location).try_cast("int"),
        "pickup_datetime": F.col(feed.pickup).cast("timestamp_ntz"),
        "dropoff_datetime": F.col(feed.dropoff).cast("timestamp_ntz"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag"),
        "passenger_count": F.col("passenger_count").try_cast("int"),
        "trip_type": (F.col("trip_type").try_cast("int") if trip_type is None
                      else F.lit(trip_type).cast("int")),
        "ehail_fee": C.money("ehail_fee") if ehail_fee is None else F.lit(ehail_fee).cast(C.MONEY),
        "payment_type": F.coalesce(F.col("payment_type").try_cast("int"), F.lit(0)),
    }
    for m in _MONEY_COLUMNS:
        cols.setdefault(m, F.col(m).try_cast(C.MONEY))
    cols["payment_type_description"] = C.payment_description(cols["payment_type"])
    staged = one.select(*[cols[c].alias(c) for c in STAGING_COLUMNS])
    return staged


def stage_green(raw: DataFrame) -> DataFrame:
    """Green trips cleaned: NULL vendors dropped, one row per (vendor, pickup time), typed, described."""
    return _stage_taxi(raw, feeds.GREEN)


def stage_yellow(raw: DataFrame) -> DataFrame:
    """Yellow trips cleaned as green, with trip type 1 and e-hail fee 0."""
    return _stage_taxi(raw, feeds.YELLOW, trip_type=1, ehail_fee=0)


FHV_STAGING_COLUMNS = ["tripid", "dispatching_base_num", "pickup_locationid", "dropoff_locationid",
                       "affiliated_base_number", "pickup_datetime", "dropoff_datetime", "sr_flag"]


def stage_fhv(raw: DataFrame) -> DataFrame:
    """For-hire trips with a base: trip id added, columns renamed and typed, repeats kept."""
    f = feeds.FHV
    key = [f.vendor, f.pickup, f.pickup_location, f.dropoff, f.dropoff_location]
    staged = raw.filter(F.col(f.vendor).isNotNull()).select(
        C.surrogate_key(C.key_columns(raw, key)).alias("tripid"),
        F.col("dispatching_base_num"),
        F.col(f.pickup_location).try_cast("int").alias("pickup_locationid"),
        F.col(f.dropoff_location).try_cast("int").alias("dropoff_locationid"),
        F.col("Affiliated_base_number").alias("affiliated_base_number"),
        F.col(f.pickup).cast("timestamp_ntz").alias("pickup_datetime"),
        F.col(f.dropoff).cast("timestamp_ntz").alias("dropoff_datetime"),
        F.col("SR_Flag").try_cast("int").alias("sr_flag"),
    )
    return staged


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: ``Boro`` becomes ``Green`` in the service zone; Unknown rows kept."""
    return zones.select(
        F.col("locationid").cast("int").alias("locationid"), "borough", "zone",
        F.replace(F.col("service_zone"), F.lit("Boro"), F.lit("Green")).alias("service_zone"),
    )
