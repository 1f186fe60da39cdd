"""Published monthly zone revenue, kept current as trip files arrive, with a log of what each file changed.

Two tables belong together.  The figures hold one row per feed, pickup month and
zone, divided by month.  The log holds, for each file, every figure that it
added trips to, before and after.  A file's log is written first, as one small
file that appears whole or not at all; its figures are then set to the logged
values.  If a run stops in between, even while it replaces a month, the next one
builds the months concerned from the log.  No trip is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart import feeds
from tripmart.functions import columns as C
from tripmart.plans.loading import backfill_all, target_table
from tripmart.session import new_database, shared_dir
from tripmart.sources.catalog import ensure_table, materialize_table, overwrite_partitions

FIGURE = ["feed", "revenue_month", "revenue_zone"]
LOG_COLUMNS = ["feed", "filename", "revenue_month", "revenue_zone", "trips_before", "trips_after", "revenue_before", "revenue_after"]
# Month (yyyy-MM) by which the figures are divided; trips without a pickup time have a month of their own.
MONTH, NO_MONTH = "month_key", "none"
_AMOUNT = T.DecimalType(28, 2)
_TYPES = {"feed": T.StringType(), "filename": T.StringType(), "revenue_month": T.TimestampNTZType(), "revenue_zone": T.IntegerType(),
          "trips": T.LongType(), "revenue": _AMOUNT, "trips_before": T.LongType(), "trips_after": T.LongType(),
          "revenue_before": _AMOUNT, "revenue_after": _AMOUNT, MONTH: T.StringType()}


def _schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, _TYPES[c]) for c in columns])


def ensure_tables(spark: SparkSession, figures: str, log: str) -> None:
    """Create the two tables unless they exist."""
    ensure_table(spark, figures, _schema([*FIGURE, "trips", "revenue", MONTH]), partition_by=[MONTH])
    ensure_table(spark, log, _schema([*LOG_COLUMNS, MONTH]))


def file_additions(loaded: DataFrame, feed: feeds.Feed) -> DataFrame:
    """Trips and revenue that each file brought to a loaded target, per pickup month and zone.

    Amounts are rounded to cents one by one; missing ones are skipped.
    """
    month = C.truncate_month(feed.pickup)
    return loaded.groupBy(F.lit(feed.name).alias("feed"), "filename", month.alias("revenue_month"),
                          F.col(feed.pickup_location).cast("int").alias("revenue_zone")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(C.round_money("total_amount")).cast(_AMOUNT).alias("revenue")).withColumn(
            MONTH, F.coalesce(C.format_month("revenue_month"), F.lit(NO_MONTH)))


def _same_figure(left: DataFrame, right: DataFrame):
    return [left[c].eqNullSafe(right[c]) for c in [MONTH, *FIGURE]]


def _set_figures(spark: SparkSession, figures: str, logged: DataFrame, months: Sequence[str]) -> None:
    """Set the figures to those after the logged changes; only ``months`` are written."""
    now = logged.select(*FIGURE, F.col("trips_after").alias("trips"), F.col("revenue_after").alias("revenue"), MONTH)
    stored = spark.table(figures).filter(F.col(MONTH).isin(list(months)))
    others = stored.join(now, _same_figure(stored, now), "left_anti")
    overwrite_partitions(others.unionByName(now).hint("rebalance", MONTH).checkpoint(), figures)
    spark.catalog.refreshTable(figures)


def _finish_last_files(spark: SparkSession, figures: str, log: str, names: Sequence[str]) -> None:
    """Build months from the log where a stopped run left the figures of the last logged files behind."""
    logged, stored = spark.table(log), spark.table(figures)
    last = logged.filter(F.col("filename").isin(list(names)))
    current = [*_same_figure(last, stored), last["trips_after"] == stored["trips"]]
    behind = [r[0] for r in last.join(stored, current, "left_anti").select(MONTH).distinct().collect()]
    if behind:
        latest = F.max_by(F.struct(F.col("trips_after").alias("trips"), F.col("revenue_after").alias("revenue")), "filename")
        fresh = logged.filter(F.col(MONTH).isin(behind)).groupBy(MONTH, *FIGURE).agg(latest.alias("latest"))
        overwrite_partitions(fresh.select(*FIGURE, "latest.*", MONTH), figures)
        spark.catalog.refreshTable(figures)


def publish_files(spark: SparkSession, additions: DataFrame, figures: str, log: str) -> int:
    """Add files that are not in the log yet, in order of their names, and return their number.

    ``additions`` comes from ``file_additions`` and should be a stored table: it
    is read once per file.  The next files of all feeds are added together,
    since feeds share no figure.  Each step reads and writes only the months
    that its files have trips in.
    """
    shared_dir(spark)
    ensure_tables(spark, figures, log)
    done: dict[str, list[str]] = {}
    for feed, name in spark.table(log).select("feed", "filename").distinct().collect():
        done.setdefault(feed, []).append(name)
    if done:
        _finish_last_files(spark, figures, log, [max(names) for names in done.values()])
    waiting: dict[str, dict[str, set[str]]] = {}
    for feed, name, month in additions.select("feed", "filename", MONTH).distinct().collect():
        if name not in done.get(feed, ()):
            waiting.setdefault(feed, {}).setdefault(name, set()).add(month)
    for step in zip_longest(*(sorted(files.items()) for files in waiting.values())):
        arrived = [files for files in step if files]
        names, months = [name for name, _ in arrived], sorted(set().union(*(m for _, m in arrived)))
        new = additions.filter(F.col("filename").isin(names))
        old = spark.table(figures).filter(F.col(MONTH).isin(months))
        revenue = F.when(old["revenue"].isNull(), new["revenue"]).otherwise(old["revenue"] + F.coalesce(new["revenue"], F.lit(0)))
        before = F.coalesce(old["trips"], F.lit(0))
        changes = new.join(old, _same_figure(new, old), "left").select(
            new["feed"], "filename", new["revenue_month"], new["revenue_zone"], before.alias("trips_before"),
            (before + new["trips"]).alias("trips_after"), old["revenue"].alias("revenue_before"),
            revenue.cast(_AMOUNT).alias("revenue_after"), new[MONTH])
        changes.select(*spark.table(log).columns).coalesce(1).write.insertInto(log)
        spark.catalog.refreshTable(log)
        _set_figures(spark, figures, spark.table(log).filter(F.col("filename").isin(names)), months)
    return sum(len(files) for files in waiting.values())


def run_restate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log of all yellow and green files, published one after another; publishing them again adds nothing."""
    db = new_database(spark, "restatements")
    loaded = backfill_all(spark, data_dir, db, ("yellow", "green"))
    yellow, green = (file_additions(target_table(spark, loaded[f.name], f), f) for f in (feeds.YELLOW, feeds.GREEN))
    additions = materialize_table(yellow.unionByName(green), f"{db}.additions")
    for _ in range(2):
        publish_files(spark, additions, f"{db}.figures", f"{db}.log")
    return spark.table(f"{db}.log").select(*LOG_COLUMNS)
