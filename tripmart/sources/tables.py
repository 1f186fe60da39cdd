"""Read the delivered trip tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripmart import feeds


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``data_dir`` as delivered."""
    return spark.read.parquet(table_path(data_dir, name))


def read_feed(spark: SparkSession, data_dir: str, feed: str | feeds.Feed) -> DataFrame:
    """Read a trip feed with its declared columns plus ``filename``."""
    f = feed if isinstance(feed, feeds.Feed) else feeds.feed(feed)
    return spark.read.schema(f.schema_with_filename).parquet(table_path(data_dir, f.table))


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(feeds.ZONES_SCHEMA).parquet(table_path(data_dir, "taxi_zones"))
