"""Relational building blocks: deduplication, ranking, percentiles, unions and lookups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def deduplicate(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One whole row per key: the row whose remaining columns are greatest.

    Written as a grouped ``max`` of a struct, so each map task first reduces its
    share of a key to one row before the shuffle; a hot key never lands in one
    task whole.  The survivor does not depend on partitioning.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    return (df.groupBy(*keys)
            .agg(F.max(F.struct(*rest)).alias("__row"))
            .select(*keys, *[F.col("__row")[c].alias(c) for c in rest])
            .select(*df.columns))


def nth_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int) -> DataFrame:
    """Rows ranked ``n`` (1-based) within each group; smaller groups vanish.

    Spark plans this with a partial window-group limit before the shuffle:
    each map task keeps at most ``n`` rows per group, so a hot group is cut
    down before it reaches one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == n).drop("__rn")


def percentiles_by(df: DataFrame, keys: Sequence[str], value: str | Column,
                   ps: Sequence[float], names: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    """Exact continuous percentiles per group (linear interpolation), plus extra aggregates.

    One ``percentile`` aggregate computes all requested points from one merged
    value-count map per group, with partial aggregation before the shuffle.
    """
    v = F.col(value) if isinstance(value, str) else value
    arr = F.percentile(v, F.array(*[F.lit(float(p)) for p in ps]))
    out = df.groupBy(*keys).agg(*extra, arr.alias("__ps"))
    return out.select(*keys, *[c for c in out.columns if c not in keys and c != "__ps"],
                      *[F.col("__ps")[i].alias(name) for i, name in enumerate(names)])


def percentile_over(df: DataFrame, keys: Sequence[str], value: str, p: float, name: str) -> DataFrame:
    """Every row with its group's exact continuous percentile of ``value``.

    Computed as a grouped percentile (reduced map-side) joined back on the keys,
    rather than a window over the whole group, so a hot group is never held by
    one task.
    """
    per_group = percentiles_by(df, keys, value, [p], [name])
    return df.join(per_group, list(keys), "left")


def union_tagged(frames: Mapping[str, DataFrame], tag_column: str = "service_type") -> DataFrame:
    """Bag union by column name, each frame tagged with its key."""
    out = None
    for tag, df in frames.items():
        tagged = df.withColumn(tag_column, F.lit(tag))
        out = tagged if out is None else out.unionByName(tagged)
    return out


def common_columns(frames: Sequence[DataFrame]) -> list[str]:
    """Columns present in every frame, in the first frame's order."""
    first, rest = frames[0], frames[1:]
    others = [set(f.columns) for f in rest]
    return [c for c in first.columns if all(c in o for o in others)]


def union_common_columns(frames: Mapping[str, DataFrame], tag_column: str = "service_type") -> DataFrame:
    cols = common_columns(list(frames.values()))
    return union_tagged({k: v.select(*cols) for k, v in frames.items()}, tag_column)


def known_zones(zones: DataFrame) -> DataFrame:
    """Zone rows usable as trip ends: borough known."""
    return zones.filter(F.col("borough") != "Unknown")


def attach_zones(trips: DataFrame, zones: DataFrame, pickup: str = "pickup_locationid",
                 dropoff: str = "dropoff_locationid") -> DataFrame:
    """Inner-join the zone dimension as pickup and as dropoff, both with a known borough.

    The planner broadcasts the small zone table, so trips are not shuffled for
    the lookup, skewed zones included.
    """
    z = known_zones(zones).select("locationid", "borough", "zone")
    pu = z.select(F.col("locationid").alias("__pu_id"), F.col("borough").alias("pickup_borough"),
                  F.col("zone").alias("pickup_zone"))
    do = z.select(F.col("locationid").alias("__do_id"), F.col("borough").alias("dropoff_borough"),
                  F.col("zone").alias("dropoff_zone"))
    return (trips.join(pu, trips[pickup] == pu["__pu_id"], "inner")
            .join(do, F.col(dropoff) == do["__do_id"], "inner")
            .drop("__pu_id", "__do_id"))
