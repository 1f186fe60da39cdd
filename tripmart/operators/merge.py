"""Merges without a MERGE statement: insert-only, earliest-file backfill, upsert and SCD type 2."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.operators.relational import deduplicate
from tripmart.session import shared_dir
from tripmart.sources.catalog import materialize_table, overwrite_partitions

# Column by which the tables of ``upsert_buckets`` are divided.
BUCKET = "key_bucket"


def new_rows(target: DataFrame, batch: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Batch rows whose key is not in the target; repeats inside the batch all stay."""
    keys = [key] if isinstance(key, str) else list(key)
    return batch.join(target.select(*keys), keys, "left_anti")


def earliest_file_rows(df: DataFrame, key: str = "unique_row_id", file_col: str = "filename") -> DataFrame:
    """Rows that came in the earliest (smallest) file among all rows with their key.

    The earliest file per key is found with a grouped ``min`` (reduced map-side,
    so a key repeated across a third of the rows is no hotter than any other),
    then joined back; adaptive execution splits a skewed join partition.
    """
    first = df.groupBy(key).agg(F.min(file_col).alias("__first"))
    return (df.join(first, (df[key] == first[key]) & (df[file_col] == first["__first"]), "left_semi"))


def upsert(target: DataFrame | None, batch: DataFrame, key: Sequence[str],
           order: Sequence[Column] | None = None) -> DataFrame:
    """Insert new keys and replace existing ones; keys absent from the batch keep their row.

    Identical repeated batch rows count once; if a batch holds several different
    rows for one key, the greatest (by ``order`` or by all columns) wins.
    """
    one = deduplicate(batch.distinct(), list(key)) if order is None else _latest(batch, key, order)
    if target is None:
        return one
    return target.join(one.select(*key), list(key), "left_anti").unionByName(one)


def upsert_buckets(spark: SparkSession, table: str, batch: DataFrame, key: Sequence[str], buckets: int = 8) -> None:
    """Upsert a batch into a stored table that is divided into ``buckets`` by key; creates it if missing.

    Only buckets with a key of the batch are read and written again.  Use the
    same number of buckets for every batch of a table.
    """
    shared_dir(spark)
    own = F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int")
    rows = batch.withColumn(BUCKET, own)
    if not spark.catalog.tableExists(table):
        materialize_table(upsert(None, rows, key), table, partition_by=[BUCKET])
        return
    touched = [r[0] for r in rows.select(BUCKET).distinct().collect()]
    stored = spark.table(table).filter(F.col(BUCKET).isin(touched))
    overwrite_partitions(upsert(stored, rows, key).checkpoint(), table)
    spark.catalog.refreshTable(table)


def _latest(batch: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(*key).orderBy(*order)
    return batch.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")


def scd2(snapshots: DataFrame, key: str, as_of: str, tracked: Sequence[str]) -> DataFrame:
    """Version history with half-open [valid_from, valid_to) ranges from dated full snapshots.

    A version starts at the first snapshot holding the key, or where a tracked
    value differs (NULL equals NULL) from the key's row in the previous
    snapshot; it ends at the snapshot that changes it or first lacks the key,
    else stays open (NULL).  Windows are per key, so a key's work is bounded by
    the number of snapshots.
    """
    rows = deduplicate(snapshots.select(key, as_of, *tracked).distinct(), [key, as_of])
    dates = rows.select(as_of).distinct()
    nxt = dates.withColumn("__next", F.lead(as_of).over(Window.orderBy(as_of)))
    prv = dates.withColumn("__prev_global", F.lag(as_of).over(Window.orderBy(as_of)))
    r = rows.join(nxt, as_of).join(prv, as_of)
    w = Window.partitionBy(key).orderBy(as_of)
    same = F.lit(True)
    for c in tracked:
        same = same & F.lag(F.col(c)).over(w).eqNullSafe(F.col(c))
    prev_date = F.lag(as_of).over(w)
    starts = (prev_date.isNull() | (prev_date != F.col("__prev_global")) | ~same)
    r = r.withColumn("__start", starts)
    r = r.withColumn("__version", F.sum(F.col("__start").cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    versions = r.groupBy(key, "__version").agg(
        F.min(as_of).alias("valid_from"), F.max(as_of).alias("__last"),
        F.max_by(F.struct(*tracked), F.col(as_of)).alias("__vals"))
    versions = versions.join(nxt.withColumnRenamed(as_of, "__last"), "__last")
    return versions.select(key, *[F.col("__vals")[c].alias(c) for c in tracked],
                           "valid_from", F.col("__next").alias("valid_to"))
