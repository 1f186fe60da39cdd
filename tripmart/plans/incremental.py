"""Incremental refresh of the monthly zone revenue mart: only touched months are recomputed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import columns as C
from tripmart.plans import marts
from tripmart.session import shared_dir
from tripmart.sources.catalog import drop_partition, overwrite_partitions

MONTH_KEY = "month_key"


def _with_key(mart: DataFrame) -> DataFrame:
    return mart.withColumn(MONTH_KEY, F.date_format("revenue_month", "yyyy-MM"))


def write_revenue_mart(spark: SparkSession, fact: DataFrame, table: str) -> None:
    """Write the mart as a table partitioned by revenue month."""
    _with_key(marts.monthly_zone_revenue(fact)).write.format("parquet").partitionBy(MONTH_KEY).saveAsTable(table)


def touched_months(batch_raw: DataFrame, pickup: str) -> list[str | None]:
    """Pickup months (``yyyy-MM``, None for a NULL pickup) present in a batch of raw trips; a short list."""
    rows = batch_raw.select(C.format_month(pickup).alias("m")).distinct().collect()
    return sorted((r["m"] for r in rows), key=lambda m: (m is None, m or ""))


def refresh_months(spark: SparkSession, table: str, fact_all: DataFrame, months: Sequence[str]) -> DataFrame:
    """Recompute the mart for ``months`` from all fact rows and overwrite only those partitions.

    Other months are left as written; a month without any rows left is removed.
    """
    if months:
        shared_dir(spark)
        fresh = _with_key(marts.monthly_zone_revenue(fact_all.filter(C.in_months("pickup_datetime", months)))).checkpoint()
        overwrite_partitions(fresh, table)
        left = {r[0] for r in fresh.select(MONTH_KEY).distinct().collect()}
        for m in set(months) - left:
            drop_partition(spark, table, MONTH_KEY, m)
        spark.catalog.refreshTable(table)
    return spark.table(table).drop(MONTH_KEY)
