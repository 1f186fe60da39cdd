"""Reference SQL of the per-partition scoring jobs, run on DuckDB over the delivered tables."""

SCORE_DURATION_BATCHES_SQL = """
    SELECT VendorID, lpep_pickup_datetime, PULocationID, DOLocationID, trip_distance,
           trip_distance * 5 AS predicted_duration
    FROM green_trips"""

LOOKUP_WITH_RESOURCE_SQL = """
    SELECT t.VendorID, t.lpep_pickup_datetime, t.PULocationID, z.zone, z.borough
    FROM green_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid"""
