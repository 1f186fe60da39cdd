"""Storage jobs: typed Parquet conversion, day partitioning, external tables, seeds and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import feeds
from tripmart.functions import columns as C
from tripmart.session import new_database, new_run_dir
from tripmart.sources import catalog
from tripmart.sources.files import write_partitioned
from tripmart.sources.tables import read_feed, read_table, read_zones, table_path

_FILE_MONTH = r"_(\d{4})-(\d{2})\.\w+$"


def file_year_month(df: DataFrame, column: str = "filename") -> DataFrame:
    """Adds ``year`` and ``month`` parsed from a monthly file name (``..._YYYY-MM.csv``)."""
    return df.withColumns({
        "year": F.regexp_extract(column, _FILE_MONTH, 1).try_cast("int"),
        "month": F.regexp_extract(column, _FILE_MONTH, 2).try_cast("int"),
    })


def csv_to_parquet(raw: DataFrame, path: str, files_per_month: int = 4, mode: str = "errorifexists") -> None:
    """Write typed Parquet partitioned by the file's year and month, ``files_per_month`` files each.

    Every hash bucket of a month has a partition of its own, which is written as
    one file.  Raise ``files_per_month`` as months grow.
    """
    keyed = file_year_month(raw)
    number = F.coalesce(F.col("year") * 12 + F.col("month"), F.lit(0))
    first, last = keyed.agg(F.min(F.col("year") * 12 + F.col("month")), F.max(F.col("year") * 12 + F.col("month"))).first()
    months = 2 + (last or 0) - (first or 0)  # one more for files whose name holds no month
    place = F.when(number > 0, number - (first or 0) + 1).otherwise(0)
    bucket = F.pmod(F.xxhash64(*raw.columns), F.lit(files_per_month)).cast("int")
    shaped = keyed.repartitionById(months * files_per_month, (place * files_per_month + bucket).cast("int"))
    shaped.write.mode(mode).partitionBy("year", "month").parquet(path)


def run_csv_to_parquet_by_month(spark: SparkSession, data_dir: str, feed: str = "green",
                                files_per_month: int = 4) -> DataFrame:
    """A feed's monthly files as Parquet partitioned by year and month, read back."""
    f = feeds.feed(feed)
    path = new_run_dir(spark, f"{f.name}_parquet")
    csv_to_parquet(read_feed(spark, data_dir, f), path, files_per_month)
    schema = T.StructType(f.schema_with_filename.fields + [T.StructField("year", T.IntegerType()),
                                                           T.StructField("month", T.IntegerType())])
    back = spark.read.schema(schema).parquet(path)
    return back.select(*f.column_names, "filename", "year", "month")


def run_hvfhv_to_parquet(spark: SparkSession, data_dir: str, files: int = 24) -> DataFrame:
    """High-volume trips read with the declared schema and written as exactly ``files`` Parquet files."""
    f = feeds.HVFHV
    path = new_run_dir(spark, "hvfhv_parquet")
    read_feed(spark, data_dir, f).repartition(files).write.mode("errorifexists").parquet(path)
    return spark.read.schema(f.schema_with_filename).parquet(path)


def run_partition_trips_by_day(spark: SparkSession, data_dir: str,
                               column: str = "tpep_pickup_datetime") -> DataFrame:
    """Yellow trips written partitioned by pickup day and sorted by vendor inside each day, read back."""
    path = new_run_dir(spark, "yellow_by_day")
    write_partitioned(read_feed(spark, data_dir, feeds.YELLOW), path, column, "day",
                      partition_column="pickup_date", cluster_by=["VendorID"])
    return spark.read.parquet(path)


def day_range_scan(partitioned: DataFrame, column: str, lo: str, hi: str,
                   partition_column: str = "pickup_date") -> DataFrame:
    """Rows with ``lo <= column < hi``, on a table partitioned by the day of ``column``.

    The same range stated on the day partition column prunes whole partitions
    before any file is opened; the timestamp predicate then trims the edges.
    """
    lo_ts, hi_ts = F.lit(lo).cast("timestamp_ntz"), F.lit(hi).cast("timestamp_ntz")
    return partitioned.filter(
        (F.col(partition_column) >= F.to_date(lo_ts)) & (F.col(partition_column) <= F.to_date(hi_ts))
        & (F.col(column) >= lo_ts) & (F.col(column) < hi_ts))


def partition_stats(partitioned: DataFrame, table_name: str, column: str = "pickup_date") -> DataFrame:
    """Rows per partition; partition ids as ``yyyyMMdd`` text, ``__NULL__`` for the NULL partition."""
    return partitioned.groupBy(column).agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.date_format(column, "yyyyMMdd"), F.lit("__NULL__")).alias("partition_id"),
        "total_rows")


def run_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count per day partition of the day-partitioned yellow table."""
    return partition_stats(run_partition_trips_by_day(spark, data_dir), "yellow_trips_partitioned")


def run_external_yellow_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A catalog table over the yellow files in place, queried for all rows."""
    db = new_database(spark, "external")
    catalog.external_table(spark, f"{db}.yellow_trips_external", table_path(data_dir, "yellow_trips"),
                           fmt="parquet", schema=feeds.YELLOW.schema_with_filename)
    return spark.sql(f"SELECT * FROM {db}.yellow_trips_external")


def run_load_zone_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone lookup written as a named, typed seed table and read back."""
    db = new_database(spark, "seeds")
    return catalog.materialize_table(read_zones(spark, data_dir), f"{db}.taxi_zone_lookup")


def coerce_int_columns(frames: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """Each frame (a group of like files) gets the listed columns as 64-bit integers, then all are unioned.

    Coercing before the union lets files whose column types drift (long in one
    month, double or text in another) meet in one schema.
    """
    out = None
    for df in frames:
        fixed = df.withColumns({c: C.coerce_long(c) for c in columns if c in df.columns})
        out = fixed if out is None else out.unionByName(fixed, allowMissingColumns=True)
    return out


def run_coerce_int_columns(spark: SparkSession, data_dir: str,
                           columns: Sequence[str] = ("PUlocationID", "DOlocationID", "SR_Flag")) -> DataFrame:
    """For-hire trips with location ids and shared-ride flag forced to 64-bit integers."""
    return coerce_int_columns([read_table(spark, data_dir, "fhv_trips")], columns)
