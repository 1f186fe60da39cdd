"""Recent trips and the high-volume feed's sized files, compared with their inputs."""

from __future__ import annotations
from tripmart.plans import storage


def test_high_volume_trips_keep_every_row_in_the_asked_number_of_files(spark, sf_tiny):
    out = storage.run_hvfhv_to_parquet(spark, sf_tiny, files=3)
    trips = spark.read.parquet(f"{sf_tiny}/hvfhv_trips.parquet").select(*out.columns)
    assert len(out.inputFiles()) == 3
    assert out.exceptAll(trips).count() == trips.exceptAll(out).count() == 0 < trips.count()
