"""Per-partition scoring: a model or a resource opened once per batch or partition, not per row."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pandas as pd
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from tripmart import feeds
from tripmart.session import new_run_dir
from tripmart.sources.tables import read_feed, read_zones


class DistanceModel:
    """Stand-in duration model: five minutes per mile."""

    minutes_per_mile = 5.0

    def predict(self, distance: pd.Series) -> pd.Series:
        return distance * self.minutes_per_mile


def score_batches(df: DataFrame, load_model: Callable[[], object], input_column: str,
                  output_column: str = "predicted_duration") -> DataFrame:
    """Append a model's prediction, loading the model once per partition and scoring Arrow batches."""
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in df.schema.fields)}, " \
             f"{output_column} double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_model()
        for batch in batches:
            batch[output_column] = model.predict(batch[input_column].astype("float64"))
            yield batch

    return df.mapInPandas(run, schema)


class ZoneLookup:
    """A read-only zone lookup opened from a file sent to every executor, like a connection to a lookup service."""

    def __init__(self, name: str):
        self._name = name
        self._table: pd.DataFrame | None = None

    def open(self) -> ZoneLookup:
        self._table = pq.read_table(SparkFiles.get(self._name)).to_pandas().set_index("locationid")
        return self

    def close(self) -> None:
        self._table = None

    def lookup(self, ids: pd.Series) -> tuple[pd.Series, pd.Series]:
        found = (ids.map(self._table[name]) for name in ("zone", "borough"))
        return tuple(column.astype(object).where(column.notna(), None) for column in found)


@contextmanager
def opened(resource: ZoneLookup):
    try:
        yield resource.open()
    finally:
        resource.close()


def lookup_zones(trips: DataFrame, zones_file: str, id_column: str = "PULocationID") -> DataFrame:
    """Append zone and borough of each row's location id, opening the lookup once per partition.

    ``zones_file`` is a single Parquet file: a cluster sends no local folders to its executors.
    """
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in trips.schema.fields)}, " \
             "zone string, borough string"
    trips.sparkSession.sparkContext.addFile(zones_file)
    name = zones_file.rpartition("/")[2]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with opened(ZoneLookup(name)) as resource:
            for batch in batches:
                batch["zone"], batch["borough"] = resource.lookup(batch[id_column])
                yield batch

    return trips.mapInPandas(run, schema)


def store_zone_lookup(spark: SparkSession, zones: DataFrame) -> str:
    """Write the zone table as one Parquet file below the shared folder, and return that file's path."""
    folder = new_run_dir(spark, "zone_lookup")
    zones.select("locationid", "zone", "borough").repartition(1).write.option("maxRecordsPerFile", 0).parquet(folder)
    return spark.read.parquet(folder).inputFiles()[0]


def run_score_duration_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips with the stand-in duration prediction, scored per Arrow batch."""
    trips = read_feed(spark, data_dir, feeds.GREEN).select(
        "VendorID", "lpep_pickup_datetime", "PULocationID", "DOLocationID", "trip_distance")
    return score_batches(trips, DistanceModel, "trip_distance")


def run_lookup_with_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Green trips with pickup zone and borough from a lookup opened once per partition."""
    lookup = store_zone_lookup(spark, read_zones(spark, data_dir))
    trips = read_feed(spark, data_dir, feeds.GREEN).select("VendorID", "lpep_pickup_datetime", "PULocationID")
    return lookup_zones(trips, lookup)
