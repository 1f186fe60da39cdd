"""Warehouse jobs: read the delivered tables of a folder, build a model, write it, return it.

Each ``run_*`` function takes a session and the folder holding the input
tables.  Models that are tables in the warehouse are written to a fresh
database below the shared folder and returned read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import feeds
from tripmart.plans import marts, staging
from tripmart.sources import catalog
from tripmart.sources.stored import stored_table
from tripmart.sources.tables import read_feed, read_zones, table_path


def staged_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_green(read_feed(spark, data_dir, feeds.GREEN))


def staged_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_yellow(read_feed(spark, data_dir, feeds.YELLOW))


def staged_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_fhv(read_feed(spark, data_dir, feeds.FHV))


def zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.dim_zones(read_zones(spark, data_dir))


def month_start(year: int, month: int) -> str:
    """The first day of a month; months past 12 run into the next years."""
    return f"{year + (month - 1) // 12:04d}-{(month - 1) % 12 + 1:02d}-01"


def _feed_between(spark: SparkSession, data_dir: str, feed: feeds.Feed, since: str | None, before: str | None) -> DataFrame:
    """Raw trips picked up from ``since`` on and before ``before``.

    Repeated trips share their pickup time, so this filter may come before
    they are dropped, where it reaches the file scan.
    """
    raw = read_feed(spark, data_dir, feed)
    if since is not None:
        raw = raw.filter(F.col(feed.pickup) >= F.lit(since).cast("timestamp_ntz"))
    if before is not None:
        raw = raw.filter(F.col(feed.pickup) < F.lit(before).cast("timestamp_ntz"))
    return raw


def fact_trips_plan(spark: SparkSession, data_dir: str, since: str | None = None, before: str | None = None) -> DataFrame:
    """Taxi facts, all of them or those of a range of pickup days."""
    return marts.fact_trips(staging.stage_green(_feed_between(spark, data_dir, feeds.GREEN, since, before)),
                            staging.stage_yellow(_feed_between(spark, data_dir, feeds.YELLOW, since, before)),
                            zone_dimension(spark, data_dir))


def fact_fhv_plan(spark: SparkSession, data_dir: str, since: str | None = None, before: str | None = None) -> DataFrame:
    """For-hire facts, all of them or those of a range of pickup days."""
    return marts.fact_fhv_trips(staging.stage_fhv(_feed_between(spark, data_dir, feeds.FHV, since, before)),
                                zone_dimension(spark, data_dir))


def stored_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi facts for the marts: built once, then read back until a trip or zone file changes.

    Every trip is kept, with the columns that marts use; ids, zone names and the
    like would make most of what is shuffled and written.  Marts read only the
    years and columns that they need.
    """
    inputs = [table_path(data_dir, name) for name in (feeds.GREEN.table, feeds.YELLOW.table, "taxi_zones")]
    build = lambda: fact_trips_plan(spark, data_dir).select(*marts.FARE_COLUMNS)
    return stored_table(spark, "fact_trip_fares", inputs, build, ["pickup_year"]).select(*marts.FARE_COLUMNS)


def _write(spark: SparkSession, df: DataFrame, job: str, table: str | None = None) -> DataFrame:
    db = catalog.job_database(spark, job)
    return catalog.materialize_table(df, f"{db}.{table or job}")


def run_stage_green(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green staging model."""
    return staged_green(spark, data_dir)


def run_stage_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yellow staging model."""
    return staged_yellow(spark, data_dir)


def run_stage_fhv(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire staging model."""
    return staged_fhv(spark, data_dir)


def run_dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone dimension."""
    return zone_dimension(spark, data_dir)


def run_fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi fact table, written and read back."""
    return _write(spark, fact_trips_plan(spark, data_dir), "fact_trips")


def run_fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """For-hire fact table, written and read back."""
    return _write(spark, fact_fhv_plan(spark, data_dir), "fact_fhv_trips")


def run_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship mart: monthly revenue per pickup zone and service, written and read back."""
    return _write(spark, marts.monthly_zone_revenue(fact_trips_plan(spark, data_dir)),
                  "monthly_zone_revenue")


def run_quarterly_revenue(spark: SparkSession, data_dir: str, first_year: int = 2019,
                          last_year: int = 2020) -> DataFrame:
    """Quarterly revenue per service with the previous year's same quarter."""
    return marts.quarterly_revenue(stored_fact_trips(spark, data_dir), first_year, last_year)


def run_quarterly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year quarterly growth per service."""
    return marts.quarterly_growth(run_quarterly_revenue(spark, data_dir))


def run_monthly_fare_percentiles(spark: SparkSession, data_dir: str, first_year: int = 2019,
                                 last_year: int = 2020) -> DataFrame:
    """Monthly fare percentiles of valid cash and card trips."""
    return marts.monthly_fare_percentiles(stored_fact_trips(spark, data_dir), first_year, last_year)


def run_fare_percentiles_for_month(spark: SparkSession, data_dir: str, year: int = 2020,
                                   month: int = 4) -> DataFrame:
    """One month of the fare percentile mart."""
    fact = stored_fact_trips(spark, data_dir).filter(F.col("pickup_month") == month)
    return marts.fare_percentiles_for_month(marts.monthly_fare_percentiles(fact, year, year), year, month)


def run_route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly route duration percentiles of for-hire trips, written and read back."""
    return _write(spark, marts.route_duration_percentiles(fact_fhv_plan(spark, data_dir)),
                  "route_duration_percentiles")


def run_nth_slowest_route(spark: SparkSession, data_dir: str, year: int = 2019, month: int = 11,
                          pickup_zones: Sequence[str] | None = None, n: int = 2) -> DataFrame:
    """The route ranked n-th by p90 duration for each chosen pickup zone (every zone by default)."""
    fact = fact_fhv_plan(spark, data_dir, month_start(year, month), month_start(year, month + 1))
    return marts.nth_slowest_route(marts.route_duration_percentiles(fact), year, month, pickup_zones, n)


def run_monthly_revenue_report(spark: SparkSession, data_dir: str, output: str | None = None,
                               export_format: str | None = None) -> DataFrame:
    """Raw-trip revenue report written as one Parquet file (optionally also CSV or JSON)."""
    from tripmart.plans.reports import monthly_revenue_report_job
    return monthly_revenue_report_job(spark, data_dir, output, export_format)


def run_hourly_zone_revenue(spark: SparkSession, data_dir: str, feed: str = "green",
                            since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Hourly revenue per pickup location of one feed, written as Parquet and read back."""
    from tripmart.sources.files import write_parquet
    from tripmart.session import new_run_dir
    out = marts.hourly_zone_revenue(read_feed(spark, data_dir, feed), feed, since)
    path = new_run_dir(spark, f"hourly_zone_revenue_{feed}")
    write_parquet(out, path, mode="errorifexists")
    return spark.read.parquet(path)


def run_hourly_revenue_by_service(spark: SparkSession, data_dir: str,
                                  since: str = "2020-01-01 00:00:00") -> DataFrame:
    """Green and yellow hourly revenue side by side with zone names, written and read back."""
    g = marts.hourly_zone_revenue(read_feed(spark, data_dir, feeds.GREEN), "green", since)
    y = marts.hourly_zone_revenue(read_feed(spark, data_dir, feeds.YELLOW), "yellow", since)
    out = marts.hourly_revenue_by_service(g, y, read_zones(spark, data_dir))
    return _write(spark, out, "hourly_revenue_by_service")


WAREHOUSE_TABLES = ["dim_zones", "stage_green", "stage_yellow", "stage_fhv", "fact_trips", "fact_fhv_trips",
                    "monthly_zone_revenue", "quarterly_revenue", "monthly_fare_percentiles",
                    "route_duration_percentiles"]


def build_warehouse(spark: SparkSession, data_dir: str, db: str, run_checks: bool = True) -> DataFrame:
    """Seed, staging, facts, marts, then the data checks; returns (table_name, row_count) per table.

    Each model is written once and later models read it back from storage, so
    no model is computed twice.  Row counts are observed while each table is
    written, with no extra scan.  An error-severity check failure stops the
    build with ``QualityError`` after the tables are written.
    """
    from pyspark.sql import Observation

    from tripmart.plans import quality

    counts = {}

    def write(name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        seen = Observation(name)
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            observed = observed.hint("rebalance", *partition_by)
        stored = catalog.materialize_table(observed, f"{db}.{name}", partition_by=partition_by)
        counts[name] = int(seen.get["rows"])
        return stored.select(*df.columns)

    def write_together(*models: tuple) -> list[DataFrame]:
        """Write models that don't need each other at the same time, so that one's last tasks leave no executor idle."""
        with ThreadPoolExecutor(len(models)) as pool:
            return [job.result() for job in [pool.submit(inheritable_thread_target(spark)(write), *model) for model in models]]

    zones, green, yellow, fhv = write_together(
        ("dim_zones", staging.dim_zones(read_zones(spark, data_dir))),
        ("stage_green", staging.stage_green(read_feed(spark, data_dir, feeds.GREEN))),
        ("stage_yellow", staging.stage_yellow(read_feed(spark, data_dir, feeds.YELLOW))),
        ("stage_fhv", staging.stage_fhv(read_feed(spark, data_dir, feeds.FHV))))
    # Facts are partitioned by pickup year: the year-filtered marts below read only their years.
    fact, fhv_fact = write_together(
        ("fact_trips", marts.fact_trips(green, yellow, zones), "pickup_year"),
        ("fact_fhv_trips", marts.fact_fhv_trips(fhv, zones), "pickup_year"))
    revenue, *_ = write_together(
        ("monthly_zone_revenue", marts.monthly_zone_revenue(fact)),
        ("quarterly_revenue", marts.quarterly_revenue(fact)),
        ("monthly_fare_percentiles", marts.monthly_fare_percentiles(fact)),
        ("route_duration_percentiles", marts.route_duration_percentiles(fhv_fact)))
    if run_checks:
        models = {"stage_green": green, "stage_yellow": yellow, "stage_fhv": fhv,
                  "monthly_zone_revenue": revenue}
        report = quality.quality_report(models, read_zones(spark, data_dir))
        quality.enforce(write("quality_report", report))
    return spark.createDataFrame([(name, counts[name]) for name in WAREHOUSE_TABLES], "table_name string, row_count bigint")


def run_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every warehouse table in dependency order and report row counts."""
    return build_warehouse(spark, data_dir, catalog.job_database(spark, "warehouse"))


def run_hourly_revenue_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly revenue and trips per pickup borough and service."""
    return marts.hourly_revenue_by_borough(stored_fact_trips(spark, data_dir))


def run_service_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips per pickup zone and service over all four feeds, with each service's share."""
    return marts.service_market_share({name: read_feed(spark, data_dir, name) for name in ("yellow", "green", "fhv", "hvfhv")},
                                      read_zones(spark, data_dir))


def run_reconcile_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staging, facts and the revenue mart, then account for every raw taxi trip from what is stored."""
    db = catalog.job_database(spark, "reconcile")
    zones = zone_dimension(spark, data_dir)
    staged = {"Green": catalog.materialize_table(staged_green(spark, data_dir), f"{db}.stage_green"),
              "Yellow": catalog.materialize_table(staged_yellow(spark, data_dir), f"{db}.stage_yellow")}
    fact = catalog.materialize_table(marts.fact_trips(staged["Green"], staged["Yellow"], zones), f"{db}.fact_trips")
    revenue = catalog.materialize_table(marts.monthly_zone_revenue(fact), f"{db}.monthly_zone_revenue")
    raw = {service: read_feed(spark, data_dir, service.lower()) for service in staged}
    return marts.reconciliation(raw, staged, zones, fact, revenue)
