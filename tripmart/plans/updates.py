"""Bring the stored warehouse up to date after a delivery: only tables whose inputs changed are built again.

Every warehouse table is a view over the version that was written last.  The
view also keeps what that version was made from, so data and record change in
one step: a build that stops halfway leaves the old version in use, and the next
update builds the table again.  Old versions stay for readers that still use
them; drop them when no job does.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmart.plans import marts, staging
from tripmart.sources.catalog import materialize_table


class Model(NamedTuple):
    """A warehouse table: how it is built, from which deliveries or tables, and by which column it is divided."""

    build: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    partition_by: tuple[str, ...] = ()


# Tables come after those that they read.
MODELS = {
    "dim_zones": Model(staging.dim_zones, ("zones",)),
    "stage_green": Model(staging.stage_green, ("green",)),
    "stage_yellow": Model(staging.stage_yellow, ("yellow",)),
    "stage_fhv": Model(staging.stage_fhv, ("fhv",)),
    "fact_trips": Model(marts.fact_trips, ("stage_green", "stage_yellow", "dim_zones"), ("pickup_year",)),
    "fact_fhv_trips": Model(marts.fact_fhv_trips, ("stage_fhv", "dim_zones"), ("pickup_year",)),
    "monthly_zone_revenue": Model(marts.monthly_zone_revenue, ("fact_trips",)),
    "quarterly_revenue": Model(marts.quarterly_revenue, ("fact_trips",)),
    "monthly_fare_percentiles": Model(marts.monthly_fare_percentiles, ("fact_trips",)),
    "route_duration_percentiles": Model(marts.route_duration_percentiles, ("fact_fhv_trips",)),
}


class Source(NamedTuple):
    """What a delivery holds: its number of files and a digest of its rows, whatever their order."""

    files: int
    digest: str


def source_state(rows: DataFrame) -> Source:
    """Read a delivery once to tell whether any row of any file differs from before."""
    # A hash skips NULLs, so where they are is hashed too.
    row = F.xxhash64(*rows.columns, *[F.col(c).isNull() for c in rows.columns]).cast("decimal(38,0)")
    files = F.count_distinct("filename") if "filename" in rows.columns else F.lit(0)
    found = rows.agg(files, F.count(F.lit(1)), F.sum(row)).first()
    return Source(found[0], f"{found[1]}:{found[2]}")


def _properties(spark: SparkSession, view: str) -> dict[str, str]:
    if not spark.catalog.tableExists(view):
        return {}
    return {r[0]: r[1] for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}


def _write_version(spark: SparkSession, view: str, rows: DataFrame, partition_by: tuple[str, ...], made_from: str) -> int:
    """Write a new version beside the old one, then point the view at it; returns the number of rows."""
    seen = Observation()
    observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"))
    if partition_by:
        observed = observed.hint("rebalance", *partition_by)
    version = f"{view}_{uuid.uuid4().hex[:12]}"
    materialize_table(observed, version, partition_by=partition_by)
    count = int(seen.get["rows"])
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('made_from' = '{made_from}', 'row_count' = '{count}') "
              f"AS SELECT {columns} FROM {version}")
    return count


def update_warehouse(spark: SparkSession, db: str, deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Build the tables of ``db`` whose deliveries changed since they were written; leave the others as they are.

    ``deliveries`` holds all rows that have arrived so far: the trips of
    ``green``, ``yellow`` and ``fhv`` with their ``filename``, and the lookup
    ``zones``.  A file published again with other rows counts as changed.  Facts
    are read back from storage for the marts.  Returns for each table whether it
    was built, from how many files it is made and how many rows it holds.
    """
    states = {name: source_state(rows) for name, rows in deliveries.items()}
    origins = {name: {name} for name in deliveries}
    report = []
    for name, model in MODELS.items():
        view = f"{db}.{name}"
        origins[name] = set().union(*(origins[i] for i in model.inputs))
        used = {origin: states[origin] for origin in sorted(origins[name])}
        made_from = hashlib.sha256(repr(used).encode()).hexdigest()
        stored = _properties(spark, view)
        rebuilt = stored.get("made_from") != made_from
        if rebuilt:
            inputs = [deliveries[i] if i in deliveries else spark.table(f"{db}.{i}") for i in model.inputs]
            count = _write_version(spark, view, model.build(*inputs), model.partition_by, made_from)
        else:
            count = int(stored["row_count"])
        report.append((name, rebuilt, sum(s.files for s in used.values()), count))
    return spark.createDataFrame(report, "table_name string, rebuilt boolean, source_files bigint, row_count bigint")
