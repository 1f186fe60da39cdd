"""Paginated sources read as Spark jobs, in parallel waves of pages."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# fetch takes a DataFrame of wanted page numbers (``api_page``) and returns the
# pages it found as (api_page, body); missing pages are simply absent.
Fetch = Callable[[DataFrame], DataFrame]


def table_fetch(pages: DataFrame) -> Fetch:
    """A fetch backed by a table of stored pages (api_page, body)."""
    stored = pages.select("api_page", "body")
    return lambda wanted: wanted.join(stored, "api_page", "inner")


def function_fetch(get_page: Callable[[int], str | None]) -> Fetch:
    """A fetch that calls ``get_page(number)`` for each wanted page inside the tasks.

    ``get_page`` returns the page body, or None when the page does not exist.
    Pages of a wave are spread over tasks, so slow remote calls run in
    parallel; nothing passes through the driver.
    """
    def run(batches):
        import pandas as pd
        for batch in batches:
            bodies = [get_page(int(p)) for p in batch["api_page"]]
            out = pd.DataFrame({"api_page": batch["api_page"].astype("int64"), "body": bodies})
            yield out[out["body"].notna()]

    return lambda wanted: wanted.repartition(F.col("api_page")).mapInPandas(run, "api_page long, body string")


def run_starts(pages: DataFrame) -> DataFrame:
    """First page of every run: pages whose predecessor is absent or an empty array."""
    p = pages.select("api_page", F.json_array_length("body").alias("n"))
    prev = p.select((F.col("api_page") + 1).alias("api_page"), F.col("n").alias("prev_n"))
    return (p.join(prev, "api_page", "left")
            .filter(F.col("prev_n").isNull() | (F.col("prev_n") == 0))
            .select("api_page"))


def read_paginated(spark: SparkSession, fetch: Fetch, starts: DataFrame, out_dir: str,
                   wave: int = 8) -> DataFrame:
    """Read every run of pages from its first page up to (not including) its first empty page.

    Each wave asks for the next ``wave`` pages of every unfinished run at once,
    so runs are read in parallel; a run stops at its first empty or missing page.  Every wave's pages are written once below ``out_dir`` before
    they are examined, so a page is fetched once and lineage stays short.  Only
    a count of unfinished runs comes back to the driver per wave.
    """
    active = starts.select(F.col("api_page").alias("run_start"), F.col("api_page").alias("cursor"))
    kept_dir = f"{out_dir}/pages"
    for i in count():
        wanted = active.select("run_start", F.explode(
            F.sequence(F.col("cursor"), F.col("cursor") + (wave - 1))).alias("api_page"))
        # A wave may ask for a page twice when one run's wave runs past its end into the next run.
        fetched = wanted.join(fetch(wanted.select("api_page").distinct()), "api_page", "left")
        wave_dir = f"{out_dir}/wave_{i:05d}"
        fetched.select("run_start", "api_page", "body").write.mode("errorifexists").parquet(wave_dir)
        got = spark.read.parquet(wave_dir).withColumn("n", F.json_array_length("body"))
        per_run = got.groupBy("run_start").agg(
            F.min(F.when(F.col("body").isNull() | (F.col("n") == 0), F.col("api_page"))).alias("stop"))
        kept = (got.join(per_run, "run_start")
                .filter(F.col("stop").isNull() | (F.col("api_page") < F.col("stop"))))
        kept.select("api_page", "body").write.mode("append").parquet(kept_dir)
        nxt = (per_run.join(active, "run_start")
               .filter(F.col("stop").isNull())
               .select("run_start", (F.col("cursor") + wave).alias("cursor")))
        active_dir = f"{out_dir}/active_{i:05d}"
        nxt.write.mode("errorifexists").parquet(active_dir)
        active = spark.read.parquet(active_dir)
        if active.isEmpty():
            break
    return spark.read.schema("api_page long, body string").parquet(kept_dir)
