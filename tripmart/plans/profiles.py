"""Profile of delivered trip files, column by column, to catch drifting deliveries before a load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.operators.relational import union_tagged
from tripmart.sources.tables import read_feed


def profile_columns(raw: DataFrame, file_column: str = "filename") -> DataFrame:
    """Rows, NULLs and exact distinct values per file and column.

    Columns of one type are turned into rows together, and equal values are
    counted before they are shuffled.  A value repeated in every row thus costs
    one row per map task, and no task holds all values of a column.
    """
    by_type: dict[str, list[str]] = {}
    for name, kind in raw.dtypes:
        if name != file_column:
            by_type.setdefault(kind, []).append(name)
    profiles = []
    for names in by_type.values():
        values = raw.unpivot([file_column], names, "column_name", "value")
        counted = values.groupBy(file_column, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        profiles.append(counted.groupBy(file_column, "column_name").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values")))
    return reduce(DataFrame.unionByName, profiles)


def profile_trip_files(feeds_raw: Mapping[str, DataFrame]) -> DataFrame:
    """Every column of every file, with the change in its share of NULLs since the feed's file before.

    The change is NULL for a feed's first file.  Empty text is a value, not NULL.
    """
    files = union_tagged({name: profile_columns(raw) for name, raw in feeds_raw.items()}, "feed")
    share = F.col("nulls") / F.col("rows")
    before = F.lag(share).over(Window.partitionBy("feed", "column_name").orderBy("filename"))
    return files.select("feed", "filename", "column_name", "rows", "nulls", "distinct_values",
                        (share - before).alias("null_share_change"))


def run_profile_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of all monthly files of the four trip feeds."""
    return profile_trip_files({name: read_feed(spark, data_dir, name) for name in feeds.FEEDS})


PROFILE_TRIP_FILES_SQL = """
    SELECT *, nulls / rows - lag(nulls / rows) OVER (PARTITION BY feed, column_name ORDER BY filename) AS null_share_change
    FROM (""" + " UNION ALL ".join(
        f"SELECT '{f.name}' AS feed, filename, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
        f"count(DISTINCT {c}) AS distinct_values FROM {f.table} GROUP BY filename"
        for f in feeds.FEEDS.values() for c in f.column_names) + ")"
