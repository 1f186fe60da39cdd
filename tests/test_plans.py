"""Physical plans: pushed filters, pruned columns, broadcast zones and no Python in the hot path."""

from __future__ import annotations

import re

from tripmart.functions.columns import format_month, in_months
from tripmart.plans import marts, scoring, warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_broadcasts_zones_and_stays_in_the_jvm(spark, sf_tiny):
    plan = plan_of(marts.monthly_zone_revenue(warehouse.fact_trips_plan(spark, sf_tiny)))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python not in plan
    assert "PushedFilters: [IsNotNull(VendorID)]" in plan


def formatted_plan(spark, df) -> str:
    """The plan with the details of every scan, not cut off."""
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    length = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    text = df._jdf.queryExecution().explainString(formatted)
    spark.conf.set("spark.sql.maxMetadataStringLength", length)
    return text


def pushed_filters(spark, df) -> list[str]:
    return re.findall(r"PushedFilters: \[([^\n]*)\]", formatted_plan(spark, df))


def scans_range_of(pushed: list[str], column: str) -> bool:
    return any(f"GreaterThanOrEqual({column}," in p and f"LessThan({column}," in p for p in pushed)


def test_facts_of_a_period_scan_only_its_pickup_times(spark, sf_tiny):
    pushed = pushed_filters(spark, warehouse.fact_trips_plan(spark, sf_tiny, "2019-01-01", "2020-01-01"))
    assert scans_range_of(pushed, "lpep_pickup_datetime") and scans_range_of(pushed, "tpep_pickup_datetime")
    assert scans_range_of(pushed_filters(spark, warehouse.run_nth_slowest_route(spark, sf_tiny)), "pickup_datetime")


def test_facts_of_chosen_months_scan_only_their_pickup_times(spark, sf_tiny):
    months = ["2019-11", "2019-12", "2020-01", "2021-03"]
    facts = warehouse.fact_trips_plan(spark, sf_tiny).filter(in_months("pickup_datetime", months))
    pushed = pushed_filters(spark, facts)
    assert scans_range_of(pushed, "lpep_pickup_datetime") and scans_range_of(pushed, "tpep_pickup_datetime")
    whole = warehouse.fact_trips_plan(spark, sf_tiny).filter(format_month("pickup_datetime").isin(months))
    assert facts.count() == whole.count() > 0


def test_marts_read_few_columns_of_the_stored_facts(spark, sf_tiny):
    for job, columns in [(warehouse.run_quarterly_revenue, {"pickup_quarter", "service_type", "total_amount"}),
                         (warehouse.run_monthly_fare_percentiles, {"pickup_month", "service_type", "fare_amount", "trip_distance", "payment_type_description"})]:
        plan = formatted_plan(spark, job(spark, sf_tiny))
        assert re.search(r"PartitionFilters: \[[^\]]*pickup_year", plan)
        read = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)
        assert len(read) == 1 and {c.split(":")[0] for c in re.sub(r"\([^)]*\)", "", read[0]).split(",")} == columns


def test_borough_hours_build_no_wide_facts(spark, sf_tiny):
    warehouse.run_hourly_revenue_by_borough(spark, sf_tiny)
    stored = warehouse.stored_fact_trips(spark, sf_tiny)
    schema = spark.read.parquet(*stored.inputFiles()).columns
    assert not {"tripid", "pickup_zone", "dropoff_zone", "dropoff_borough"} & set(schema)


def test_quarterly_revenue_reads_facts_stored_for_marts(spark, sf_tiny):
    stored = spark.read.parquet(*warehouse.run_quarterly_revenue(spark, sf_tiny).inputFiles()).columns
    assert sorted([*stored, "pickup_year"]) == sorted(marts.FARE_COLUMNS)


def test_month_start():
    assert warehouse.month_start(2019, 11) == "2019-11-01" and warehouse.month_start(2019, 13) == "2020-01-01"


def test_deduplication_reduces_before_the_shuffle(spark, sf_tiny):
    plan = plan_of(warehouse.staged_yellow(spark, sf_tiny))
    assert "partial_max" in plan


def test_python_only_in_per_partition_scoring(spark, sf_tiny):
    plan = plan_of(scoring.run_score_duration_batches(spark, sf_tiny))
    assert "MapInPandas" in plan or "PythonMapInArrow" in plan or "MapInArrow" in plan


def test_nth_per_group_limits_each_group_before_the_shuffle(spark):
    from pyspark.sql import functions as F
    from tripmart.operators.relational import nth_per_group
    df = spark.range(1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("v"))
    out = nth_per_group(df, ["k"], [F.col("v").desc()], 2)
    assert "WindowGroupLimit" in plan_of(out) and "Partial" in plan_of(out)
    assert sorted(tuple(r) for r in out.collect()) == [(0, 996), (1, 994), (2, 995)]
