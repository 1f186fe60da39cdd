"""Idempotent loading of monthly trip files into partitioned target tables.

A target table holds ``unique_row_id``, ``filename`` and the feed's columns,
partitioned by the month of the pickup time.  A row's fingerprint includes its
pickup time, so a batch can only collide with target rows of the pickup months
it contains: each load reads just those partitions of the target instead of
its whole history.  Merging is insert-only (an anti-join plus an append), so
re-running a load, or replaying a batch, adds nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import feeds
from tripmart.functions import columns as C
from tripmart.operators.merge import earliest_file_rows, new_rows
from tripmart.session import new_database, shared_dir
from tripmart.sources import catalog
from tripmart.sources.tables import read_feed

PARTITION_COLUMN = "pickup_month"
PARTITION_COMMENT = "Month (yyyy-MM) of the pickup time; lets a load read only the months it touches"


def target_schema(feed: feeds.Feed) -> T.StructType:
    fields = [T.StructField("unique_row_id", T.StringType()), T.StructField("filename", T.StringType())]
    fields += list(feed.schema.fields)
    return T.StructType(fields + [T.StructField(PARTITION_COLUMN, T.StringType())])


def target_columns(feed: feeds.Feed) -> list[str]:
    return ["unique_row_id", "filename"] + feed.column_names


def ensure_target(spark: SparkSession, table: str, feed: feeds.Feed) -> bool:
    """Create the typed, commented target table of a feed unless it exists."""
    comments = dict(feed.descriptions)
    comments[PARTITION_COLUMN] = PARTITION_COMMENT
    return catalog.ensure_table(spark, table, target_schema(feed), comments, partition_by=[PARTITION_COLUMN])


def fingerprinted(raw: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Adds ``unique_row_id`` and the partition column; keeps the feed columns and ``filename``."""
    fp = C.row_fingerprint(C.key_columns(raw, feed.fingerprint_columns))
    return raw.select(fp.alias("unique_row_id"), "filename", *feed.column_names,
                      C.format_month(feed.pickup).alias(PARTITION_COLUMN))


def batch_months(raw: DataFrame, feed: feeds.Feed) -> list[str | None]:
    """Pickup months present in raw rows, from a scan of the pickup column alone."""
    return [r[0] for r in raw.select(C.format_month(feed.pickup).alias("m")).distinct().collect()]


def merge_insert_only(spark: SparkSession, table: str, batch: DataFrame,
                      months: list[str | None] | None = None, key: str = "unique_row_id",
                      partition: str = PARTITION_COLUMN) -> None:
    """Append the batch rows whose key is not yet in the table.

    The target is read only in the ``partition`` values present in the batch
    (for loads, the file's pickup month plus late and wild pickups), which is
    sound because equal keys imply equal partition values.  Callers that know
    a superset of those values (from a one-column scan of the raw rows) pass
    it, so the batch itself is computed only once.  The batch's own session
    reads and writes the target, so a streaming micro-batch sees the files
    its earlier batches added.
    """
    session = batch.sparkSession if batch.sparkSession is not None else spark
    session.catalog.refreshTable(table)
    if months is None:
        months = [r[0] for r in batch.select(partition).distinct().collect()]
    known = [m for m in months if m is not None]
    cond = F.col(partition).isin(known) if known else F.lit(False)
    if len(known) < len(months):
        cond = cond | F.col(partition).isNull()
    target = session.table(table).filter(cond)
    fresh = new_rows(target, batch, key)
    # Group rows by partition before writing so each month gets a few large files rather than one
    # small file per task; adaptive execution splits a hot month over several writers.
    fresh.select(*session.table(table).columns).hint("rebalance", partition).write.insertInto(table)


def load_month(spark: SparkSession, raw: DataFrame, table: str, feed: feeds.Feed, year: int, month: int) -> None:
    """Create the target if missing, fingerprint one monthly file's rows and merge them insert-only."""
    ensure_target(spark, table, feed)
    batch = raw.filter(F.col("filename") == feed.file_name(year, month))
    merge_insert_only(spark, table, fingerprinted(batch, feed), batch_months(batch, feed))


def backfill(spark: SparkSession, raw: DataFrame, table: str, feed: feeds.Feed) -> None:
    """Load every month of a feed in one run: per fingerprint only the rows of its earliest file."""
    ensure_target(spark, table, feed)
    merge_insert_only(spark, table, earliest_file_rows(fingerprinted(raw, feed)), batch_months(raw, feed))


def replace_file(spark: SparkSession, table: str, feed: feeds.Feed, deliveries: DataFrame, file_name: str) -> None:
    """Bring a loaded target in line with a re-published file.

    ``deliveries`` holds the raw rows of every file, the revised one in place of
    the old.  Only pickup months with rows of the old or the revised file are
    built anew: there, withdrawn trips go, or come back from the next file that
    holds them.  Loading the same file again changes nothing.
    """
    shared_dir(spark)
    old = spark.table(table).filter(F.col("filename") == file_name).select(PARTITION_COLUMN).distinct()
    months = {r[0] for r in old.collect()} | set(batch_months(deliveries.filter(F.col("filename") == file_name), feed))
    if not months:
        return
    touched = deliveries.filter(C.in_months(feed.pickup, months))
    fresh = earliest_file_rows(fingerprinted(touched, feed)).hint("rebalance", PARTITION_COLUMN).checkpoint()
    catalog.overwrite_partitions(fresh, table)
    for emptied in months - {r[0] for r in fresh.select(PARTITION_COLUMN).distinct().collect()}:
        catalog.drop_partition(spark, table, PARTITION_COLUMN, emptied)
    spark.catalog.refreshTable(table)


def target_table(spark: SparkSession, table: str, feed: feeds.Feed) -> DataFrame:
    return spark.table(table).select(*target_columns(feed))


def _month_job(spark: SparkSession, data_dir: str, feed: feeds.Feed, year: int, month: int) -> DataFrame:
    db = new_database(spark, f"load_{feed.name}")
    table = f"{db}.{feed.table}_target"
    raw = read_feed(spark, data_dir, feed)
    load_month(spark, raw, table, feed, year, month)
    load_month(spark, raw, table, feed, year, month)
    return target_table(spark, table, feed)


def run_load_yellow_month(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 3) -> DataFrame:
    """Yellow target after loading one month twice (the second load adds nothing)."""
    return _month_job(spark, data_dir, feeds.YELLOW, year, month)


def run_load_green_month(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 3) -> DataFrame:
    """Green target after loading one month twice."""
    return _month_job(spark, data_dir, feeds.GREEN, year, month)


def run_load_fhv_month(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 3) -> DataFrame:
    """For-hire target after loading one month twice."""
    return _month_job(spark, data_dir, feeds.FHV, year, month)


def backfill_all(spark: SparkSession, data_dir: str, db: str,
                 feed_names: Sequence[str] = ("yellow", "green", "fhv")) -> dict[str, str]:
    """Backfill each feed into its own target table of ``db``; returns feed -> table."""
    tables = {}
    for name in feed_names:
        f = feeds.feed(name)
        table = f"{db}.{f.table}_target"
        backfill(spark, read_feed(spark, data_dir, f), table, f)
        tables[name] = table
    return tables


def run_backfill_trips(spark: SparkSession, data_dir: str, feed: str = "yellow") -> DataFrame:
    """Backfill all feeds and months in one run; returns one feed's target."""
    db = new_database(spark, "backfill")
    tables = backfill_all(spark, data_dir, db)
    return target_table(spark, tables[feed], feeds.feed(feed))


def run_load_audit(spark: SparkSession, data_dir: str, pattern: str = "%yellow_tripdata_2020%") -> DataFrame:
    """Rows and distinct fingerprints per file-name year of the backfilled yellow target."""
    from tripmart.plans.analyses import load_audit
    db = new_database(spark, "audit")
    f = feeds.YELLOW
    table = f"{db}.{f.table}_target"
    backfill(spark, read_feed(spark, data_dir, f), table, f)
    return load_audit(target_table(spark, table, f), pattern)


def run_ensure_trip_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the three target tables if missing (twice, the second time with rows present) and list their columns, without the partition column."""
    db = new_database(spark, "targets")
    chosen = [feeds.YELLOW, feeds.GREEN, feeds.FHV]
    for f in chosen:
        ensure_target(spark, f"{db}.{f.table}_target", f)
    load_month(spark, read_feed(spark, data_dir, feeds.YELLOW), f"{db}.yellow_trips_target",
               feeds.YELLOW, 2019, 1)
    for f in chosen:
        ensure_target(spark, f"{db}.{f.table}_target", f)
    rows = []
    for f in chosen:
        name = f"{f.table}_target"
        columns = [c for c in catalog.describe_columns(spark, f"{db}.{name}") if c[0] != PARTITION_COLUMN]
        for i, (col, dtype, comment) in enumerate(columns, start=1):
            rows.append((name, col, dtype, i, comment))
    schema = "table_name string, column_name string, data_type string, ordinal int, comment string"
    return spark.createDataFrame(rows, schema)
