"""Reference SQL of the ad-hoc analyses, run on DuckDB over the delivered tables."""

DISTANCE_SEGMENTS_SQL = """
    SELECT CASE WHEN trip_distance IS NULL THEN 'error' WHEN trip_distance <= 1 THEN '1_mile'
             WHEN trip_distance <= 3 THEN '1_to_3_miles' WHEN trip_distance <= 7 THEN '3_to_7_miles'
             WHEN trip_distance <= 10 THEN '7_to_10_miles' ELSE 'more_than_10_miles' END
             AS trip_distance_bucket,
           CAST(CASE WHEN trip_distance IS NULL THEN 6 WHEN trip_distance <= 1 THEN 1
             WHEN trip_distance <= 3 THEN 2 WHEN trip_distance <= 7 THEN 3
             WHEN trip_distance <= 10 THEN 4 ELSE 5 END AS INTEGER) AS trip_distance_bucket_sort,
           count(*) AS trips
    FROM green_trips
    WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01' AND lpep_dropoff_datetime < TIMESTAMP '2019-11-01'
    GROUP BY 1, 2 ORDER BY 2"""

LONGEST_TRIP_PER_DAY_SQL = """
    SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
    FROM green_trips WHERE lpep_pickup_datetime >= TIMESTAMP '2019-10-01'
    GROUP BY 1 ORDER BY max_trip_distance DESC NULLS LAST, pickup_date"""

TOP_PICKUP_ZONES_SQL = """
    SELECT zone, count(*) AS num_rides_on_dt,
           CAST(round(CAST(sum(total_amount) AS DECIMAL(38,10)), 2) AS DECIMAL(28,2)) AS total_amount_on_dt
    FROM green_trips t LEFT JOIN taxi_zones z ON t.PULocationID = z.locationid
    WHERE CAST(lpep_pickup_datetime AS DATE) = DATE '2019-10-18'
    GROUP BY zone HAVING sum(total_amount) > 13000
    ORDER BY total_amount_on_dt DESC NULLS LAST, zone ASC NULLS LAST"""

LARGEST_TIPS_SQL = """
    SELECT t.VendorID AS vendor_id, t.lpep_pickup_datetime AS pickup_datetime,
           t.lpep_dropoff_datetime AS dropoff_datetime, t.tip_amount,
           pz.borough AS pu_borough, pz.zone AS pu_zone, dz.borough AS do_borough, dz.zone AS do_zone
    FROM green_trips t JOIN taxi_zones pz ON t.PULocationID = pz.locationid
    LEFT JOIN taxi_zones dz ON t.DOLocationID = dz.locationid
    WHERE t.lpep_pickup_datetime >= TIMESTAMP '2019-10-01'
    ORDER BY tip_amount DESC NULLS LAST, pickup_datetime ASC NULLS LAST, dropoff_datetime ASC NULLS LAST,
      vendor_id ASC NULLS LAST, do_zone ASC NULLS LAST"""

ZERO_FARE_TRIPS_SQL = """
    SELECT tpep_pickup_datetime, tpep_dropoff_datetime FROM yellow_trips WHERE fare_amount = 0"""

ACTIVE_VENDORS_SQL = """
    SELECT DISTINCT VendorID FROM yellow_trips
    WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2019-03-01 00:00:00' AND TIMESTAMP '2019-03-15 00:00:00'"""

TRIPS_ON_DAY_SQL = """
    SELECT count(*) AS trips FROM hvfhv_trips WHERE CAST(pickup_datetime AS DATE) = DATE '2021-06-15'"""

LONGEST_TRIP_HOURS_SQL = """
    SELECT max(epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 3.6e9 AS max_hours
    FROM hvfhv_trips"""

PICKUPS_PER_ZONE_SQL = """
    SELECT z.zone, count(*) AS trips FROM hvfhv_trips t JOIN taxi_zones z ON t.PULocationID = z.locationid
    GROUP BY z.zone"""

BASE_ID_CODES_SQL = """
    SELECT CASE WHEN n IS NULL THEN NULL
             ELSE (CASE WHEN n % 7 = 0 THEN 's/' WHEN n % 3 = 0 THEN 'a/' ELSE 'e/' END)
                  || lpad(lower(hex(n)), CAST(greatest(3, length(hex(n))) AS INTEGER), '0') END AS base_id,
           CAST(pickup_datetime AS DATE) AS pickup_date, CAST(dropoff_datetime AS DATE) AS dropoff_date,
           PULocationID, DOLocationID
    FROM (SELECT *, TRY_CAST(substr(dispatching_base_num, 2) AS BIGINT) AS n FROM hvfhv_trips)"""

FILE_STATS_SQL = """
    SELECT 'green' AS feed, filename, count(*) AS rows FROM green_trips GROUP BY filename
    UNION ALL SELECT 'yellow', filename, count(*) FROM yellow_trips GROUP BY filename
    UNION ALL SELECT 'fhv', filename, count(*) FROM fhv_trips GROUP BY filename
    UNION ALL SELECT 'hvfhv', filename, count(*) FROM hvfhv_trips GROUP BY filename"""


def _audit(feed: str, table: str, pickup: str) -> str:
    return f"""
    SELECT '{feed}' AS feed, filename, count(*) AS rows,
      count_if(CAST({pickup} AS DATE) < m) AS pickup_before_month,
      count_if(CAST({pickup} AS DATE) >= m + INTERVAL 1 MONTH) AS pickup_after_month,
      count_if({pickup} IS NULL) AS pickup_missing
    FROM (SELECT *, TRY_CAST(regexp_extract(filename, '_(\\d{{4}}-\\d{{2}})\\.\\w+$', 1) || '-01' AS DATE) AS m
          FROM {table})
    GROUP BY filename, m"""


FILE_MONTH_AUDIT_SQL = " UNION ALL ".join([
    _audit("green", "green_trips", "lpep_pickup_datetime"), _audit("yellow", "yellow_trips", "tpep_pickup_datetime"),
    _audit("fhv", "fhv_trips", "pickup_datetime"), _audit("hvfhv", "hvfhv_trips", "pickup_datetime")])


def _late(feed: str, table: str, vendor: str, pickup: str, dropoff: str, start: str, end: str) -> str:
    key = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '')" for c in (vendor, pickup, dropoff, start, end))
    return f"""
    SELECT '{feed}' AS feed, filename, count_if(late) AS late_rows, count_if(late AND first < filename) AS already_loaded
    FROM (SELECT filename, min(filename) OVER (PARTITION BY {key}) AS first,
            coalesce({pickup} < TRY_CAST(regexp_extract(filename, '(\\d{{4}}-\\d{{2}})', 1) || '-01' AS TIMESTAMP), false) AS late
          FROM {table})
    GROUP BY filename"""


LATE_DELIVERY_REPORT_SQL = " UNION ALL ".join([
    _late("yellow", "yellow_trips", "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    _late("green", "green_trips", "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"),
    _late("fhv", "fhv_trips", "dispatching_base_num", "pickup_datetime", "dropOff_datetime", "PUlocationID", "DOlocationID")])
