"""Ride API jobs: read the paginated API, flatten nested records, child tables, growing schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.columns import parse_timestamp
from tripmart.operators.nested import flatten_nested, split_child_tables
from tripmart.session import new_database, new_run_dir
from tripmart.sources.pages import read_paginated, run_starts, table_fetch
from tripmart.sources.tables import read_table

# Ride records as delivered.  Numbers are read as text first because some are sent as text.
RIDE_SCHEMA = """struct<
  record_hash: string, vendor_name: string,
  Trip_Pickup_DateTime: string, Trip_Dropoff_DateTime: string, Trip_Distance: string,
  coordinates: struct<start: struct<lon: string, lat: string>, end: struct<lon: string, lat: string>>,
  payment: struct<type: string, fare_amt: string, tip_amt: string>,
  passengers: array<struct<name: string, rating: string>>,
  stops: array<struct<lon: string, lat: string>>,
  surcharge: struct<congestion: string, airport: string>>"""

# Output type of each flattened column; anything not listed stays text.
FLAT_TYPES = {
    "trip_pickup_datetime": "timestamp", "trip_dropoff_datetime": "timestamp",
    "trip_distance": "double", "coordinates__start__lon": "double", "coordinates__start__lat": "double",
    "coordinates__end__lon": "double", "coordinates__end__lat": "double",
    "payment__fare_amt": "double", "payment__tip_amt": "double",
    "surcharge__congestion": "double", "surcharge__airport": "double",
}


def explode_pages(pages: DataFrame) -> DataFrame:
    """One row per record of each page: api_page, position, record_hash, record JSON text."""
    recs = pages.select("api_page", F.posexplode(F.from_json("body", "array<string>")).alias("position", "record"))
    return recs.select("api_page", F.col("position").cast("int").alias("position"),
                       F.get_json_object("record", "$.record_hash").alias("record_hash"), "record")


def parse_records(records: DataFrame) -> DataFrame:
    return records.select(F.from_json("record", RIDE_SCHEMA).alias("r")).select("r.*")


def _typed(flat: DataFrame) -> DataFrame:
    out = []
    for c in flat.columns:
        t = FLAT_TYPES.get(c)
        if t == "timestamp":
            out.append(parse_timestamp(c).alias(c))
        elif t:
            out.append(F.col(c).try_cast(t).alias(c))
        else:
            out.append(F.col(c))
    return flat.select(*out)


def flatten_records(records: DataFrame) -> DataFrame:
    """Nested ride records as typed flat columns named by their lower-cased path joined with ``__``."""
    return _typed(flatten_nested(parse_records(records)))


def passenger_children(records: DataFrame) -> DataFrame:
    kids = split_child_tables(parse_records(records), "record_hash", "passengers")
    return kids.withColumn("rating", F.col("rating").try_cast("double"))


def stop_children(records: DataFrame) -> DataFrame:
    kids = split_child_tables(parse_records(records), "record_hash", "stops")
    return kids.select("record_hash", "list_index", F.col("lon").try_cast("double").alias("lon"),
                       F.col("lat").try_cast("double").alias("lat"))


def read_ride_api(spark: SparkSession, pages: DataFrame, wave: int = 32) -> DataFrame:
    """Read every run of the stored page API in waves and return one row per record."""
    out_dir = new_run_dir(spark, "ride_pages")
    read = read_paginated(spark, table_fetch(pages), run_starts(pages), out_dir, wave=wave)
    return explode_pages(read)


# Batches of a load that isn't told how many pages to take at a time.
BATCHES = 8


def evolve_in_batches(spark: SparkSession, records: DataFrame, table: str, batch_pages: int | None = None) -> DataFrame:
    """Append records batch by batch (in page order) to one flat table that grows new columns.

    A batch carries only the top-level fields present in its records; a column
    first seen later is added to the table (NULL for earlier rows).  Existing
    columns are never dropped or retyped.
    """
    bounds = records.agg(F.min("api_page").alias("lo"), F.max("api_page").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], flatten_records(records.limit(0)).schema)
    lo = bounds["lo"]
    # The number of batches stays the same as pages grow.
    batch_pages = batch_pages or (bounds["hi"] - lo) // BATCHES + 1
    while lo <= bounds["hi"]:
        batch = records.filter(F.col("api_page").between(lo, lo + batch_pages - 1))
        present = {r[0].lower() for r in batch.select(
            F.explode(F.json_object_keys("record")).alias("k")).distinct().collect()}
        flat = flatten_records(batch)
        flat = flat.select(*[c for c in flat.columns if c.split("__")[0] in present])
        if not spark.catalog.tableExists(table):
            flat.write.format("parquet").saveAsTable(table)
        else:
            have = spark.table(table).schema
            new = [f for f in flat.schema.fields if f.name not in have.fieldNames()]
            if new:
                spec = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
                spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({spec})")
            target = spark.table(table).schema
            aligned = flat.select(*[
                (F.col(f.name) if f.name in flat.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in target.fields])
            aligned.write.insertInto(table)
        lo += batch_pages
    return spark.table(table)


def run_read_ride_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every run of the ride API pages."""
    return read_ride_api(spark, read_table(spark, data_dir, "ride_pages"))


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_pages(read_table(spark, data_dir, "ride_pages"))


def run_flatten_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat parent table of the ride records, written and read back."""
    db = new_database(spark, "rides")
    flatten_records(_records(spark, data_dir)).write.format("parquet").saveAsTable(f"{db}.rides")
    return spark.table(f"{db}.rides")


def run_split_ride_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger and stop child tables of the ride records; returns the passengers."""
    db = new_database(spark, "ride_children")
    records = _records(spark, data_dir)
    stop_children(records).write.format("parquet").saveAsTable(f"{db}.ride_stops")
    passenger_children(records).write.format("parquet").saveAsTable(f"{db}.ride_passengers")
    return spark.table(f"{db}.ride_passengers")


def run_evolve_ride_schema(spark: SparkSession, data_dir: str, batch_pages: int | None = None) -> DataFrame:
    """Ride records loaded batch by batch into one flat table whose schema grows."""
    db = new_database(spark, "ride_evolve")
    return evolve_in_batches(spark, _records(spark, data_dir), f"{db}.rides", batch_pages)
