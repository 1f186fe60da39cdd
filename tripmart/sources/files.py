"""File readers and writers: CSV, Parquet, JSON and text, sized and partitioned output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv_typed(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType,
                   mode: str = "FAILFAST", header: bool = True) -> DataFrame:
    """Headed CSV read with a declared schema (columns by position); bad rows fail by default.

    Compressed files (``.csv.gz``) are decompressed by suffix, one task per file.
    """
    return spark.read.schema(schema).options(header=header, mode=mode).csv(_paths(paths))


def read_csv_strings(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Headed CSV with every column read as text, named from the header."""
    return spark.read.options(header=True, inferSchema=False).csv(_paths(paths))


def read_csv_inferred(spark: SparkSession, paths: str | Sequence[str], ratio: float = 0.1) -> DataFrame:
    """Headed CSV with types inferred from a sample of the rows."""
    return spark.read.options(header=True, inferSchema=True, samplingRatio=ratio).csv(_paths(paths))


def read_parquet_glob(spark: SparkSession, *globs: str, schema: T.StructType | None = None) -> DataFrame:
    """Many Parquet files or months at once, local or object-store URIs."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*globs)


def read_json(spark: SparkSession, paths: str | Sequence[str], schema: T.StructType | None = None,
              multiline: bool = True) -> DataFrame:
    """JSON documents, pretty-printed arrays included, one row per top-level element."""
    reader = spark.read.option("multiLine", multiline)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(_paths(paths))


def scan_text(spark: SparkSession, paths: str | Sequence[str], contains: str) -> DataFrame:
    """Text lines that hold a substring (case-sensitive)."""
    return spark.read.text(_paths(paths)).filter(F.col("value").contains(contains))


def with_source_file(df: DataFrame, column: str = "filename") -> DataFrame:
    """Adds the name of the file each row was read from."""
    return df.withColumn(column, F.col("_metadata.file_name"))


def file_stats(df: DataFrame) -> DataFrame:
    """Bytes and rows per input file of a file-based DataFrame, from Spark's file metadata."""
    return (df.select(F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_size").alias("file_bytes"))
            .groupBy("file_name", "file_bytes").agg(F.count(F.lit(1)).alias("rows")))


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write Parquet; ``errorifexists`` fails on an existing path, ``overwrite`` replaces it."""
    df.write.mode(mode).parquet(path)


def write_sized(df: DataFrame, path: str, files: int, by: Sequence[str | Column] = (),
                mode: str = "errorifexists", fmt: str = "parquet") -> None:
    """Write exactly ``files`` output files (hash-partitioned by ``by`` when given).

    A repartition rather than ``coalesce`` keeps the upstream stages at full
    parallelism; only the final write is narrowed.
    """
    shaped = df.repartition(files, *by) if by else df.repartition(files)
    shaped.write.mode(mode).format(fmt).save(path)


def export_table(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists",
                 **options) -> None:
    """Send a result to CSV, JSON, Parquet or any installed connector format."""
    if fmt == "csv":
        options.setdefault("header", "true")
    df.write.mode(mode).format(fmt).options(**options).save(path)


def write_partitioned(df: DataFrame, path: str, column: str, grain: str = "day",
                      partition_column: str | None = None, mode: str = "errorifexists",
                      cluster_by: Sequence[str] = ()) -> None:
    """Partition by the day, month or year of a timestamp; sort by ``cluster_by`` inside each.

    Rows are rebalanced by the partition value so each output partition is
    written by few tasks into few files; adaptive execution splits a hot day
    across tasks instead of sending it to one.  Row-group statistics on the
    sorted cluster columns then allow block skipping.
    """
    name = partition_column or {"day": "pickup_date", "month": "pickup_month",
                                "year": "pickup_year", "hour": "pickup_hour"}[grain]
    value = {"day": F.to_date(column),
             "month": F.date_format(column, "yyyy-MM"),
             "year": F.year(column),
             "hour": F.date_format(column, "yyyy-MM-dd-HH")}[grain]
    keyed = df.withColumn(name, value)
    keyed = keyed.hint("rebalance", name).sortWithinPartitions(name, *cluster_by)
    keyed.write.mode(mode).partitionBy(name).parquet(path)


def _paths(paths: str | Sequence[str]) -> list[str] | str:
    return paths if isinstance(paths, str) else list(paths)
