"""Database sinks over JDBC, written in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", batch: int = 100_000,
               properties: dict | None = None) -> None:
    """Replace (``overwrite``) or append to a database table, sending rows in batches of ``batch``.

    ``truncate`` keeps the table definition on replace; each task inserts its
    rows with batched statements, so the load is spread over the executors.
    """
    options = {"batchsize": str(batch), "truncate": "true"}
    options.update(properties or {})
    df.write.mode(mode).options(**options).jdbc(url, table)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.options(**(properties or {})).jdbc(url, table)
