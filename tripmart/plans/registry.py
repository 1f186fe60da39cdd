"""Dispatching-base register: snapshot upserts and full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.merge import scd2, upsert_buckets
from tripmart.session import new_database
from tripmart.sources.tables import read_table

TRACKED = ["base_name", "dba_name", "license_status", "borough", "fleet_size", "phone"]
REGISTRY_COLUMNS = ["base_num", "snapshot_date"] + TRACKED


def apply_snapshots(spark: SparkSession, registry: DataFrame, table: str) -> DataFrame:
    """Merge each snapshot, oldest first, into ``table`` as an upsert by exact base number.

    The table is divided by base number, and a snapshot rewrites only the parts
    with bases that it holds.
    """
    dates = [r[0] for r in registry.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for day in dates:
        batch = registry.filter(F.col("snapshot_date") == F.lit(day)).select(*REGISTRY_COLUMNS)
        upsert_buckets(spark, table, batch, ["base_num"])
    return (spark.table(table) if dates else registry.limit(0)).select(*REGISTRY_COLUMNS)


def base_history(registry: DataFrame) -> DataFrame:
    """Half-open validity ranges of every base's tracked attributes."""
    return scd2(registry, "base_num", "snapshot_date", TRACKED)


def run_upsert_base_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register after applying every snapshot as an upsert."""
    db = new_database(spark, "registry")
    return apply_snapshots(spark, read_table(spark, data_dir, "base_registry"), f"{db}.bases")


def run_scd2_base_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Version history of every base, written and read back."""
    db = new_database(spark, "registry_history")
    base_history(read_table(spark, data_dir, "base_registry")).write.format("parquet") \
        .saveAsTable(f"{db}.base_history")
    return spark.table(f"{db}.base_history")


def base_key(c: str) -> F.Column:
    """Base number as matched across tables: trimmed and upper-cased."""
    return F.upper(F.trim(F.col(c)))


def monthly_base_trips(fhv: DataFrame, registry: DataFrame) -> DataFrame:
    """For-hire trips per pickup month, base and the base's licence status in force at pickup.

    The register's version history is joined on the normalised base number with
    the pickup date inside the version's [valid_from, valid_to) range.  Spark
    broadcasts the history as long as it is small, and splits hot bases
    otherwise; trips of a base with no version in force keep a NULL status.
    """
    reg = registry.withColumn("base_num", base_key("base_num"))
    history = base_history(reg).select(
        F.col("base_num").alias("__base"), "license_status", "valid_from", "valid_to")
    trips = (fhv.filter(F.col("dispatching_base_num").isNotNull())
             .select(base_key("dispatching_base_num").alias("base_num"),
                     F.to_date("pickup_datetime").alias("__day"),
                     F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month")))
    cond = ((trips["base_num"] == history["__base"]) & (trips["__day"] >= history["valid_from"])
            & (history["valid_to"].isNull() | (trips["__day"] < history["valid_to"])))
    return (trips.join(history, cond, "left")
            .groupBy("pickup_month", "base_num", "license_status")
            .agg(F.count(F.lit(1)).alias("trips")))


def run_monthly_base_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire trips per month, base and licence status at pickup."""
    return monthly_base_trips(read_table(spark, data_dir, "fhv_trips"), read_table(spark, data_dir, "base_registry"))
