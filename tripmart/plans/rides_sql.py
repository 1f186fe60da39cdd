"""Reference SQL of the ride API jobs, run on DuckDB over the stored pages."""

_RECORDS = """
    SELECT unnest(CAST(json_extract(body, '$[*]') AS JSON[])) AS rec FROM ride_pages"""

FLATTEN_RIDE_RECORDS_SQL = f"""
    SELECT rec->>'record_hash' AS record_hash, rec->>'vendor_name' AS vendor_name,
      TRY_STRPTIME(rec->>'Trip_Pickup_DateTime', '%Y-%m-%d %H:%M:%S') AS trip_pickup_datetime,
      TRY_STRPTIME(rec->>'Trip_Dropoff_DateTime', '%Y-%m-%d %H:%M:%S') AS trip_dropoff_datetime,
      TRY_CAST(rec->>'Trip_Distance' AS DOUBLE) AS trip_distance,
      TRY_CAST(rec->'coordinates'->'start'->>'lon' AS DOUBLE) AS coordinates__start__lon,
      TRY_CAST(rec->'coordinates'->'start'->>'lat' AS DOUBLE) AS coordinates__start__lat,
      TRY_CAST(rec->'coordinates'->'end'->>'lon' AS DOUBLE) AS coordinates__end__lon,
      TRY_CAST(rec->'coordinates'->'end'->>'lat' AS DOUBLE) AS coordinates__end__lat,
      rec->'payment'->>'type' AS payment__type,
      TRY_CAST(rec->'payment'->>'fare_amt' AS DOUBLE) AS payment__fare_amt,
      TRY_CAST(rec->'payment'->>'tip_amt' AS DOUBLE) AS payment__tip_amt,
      TRY_CAST(rec->'surcharge'->>'congestion' AS DOUBLE) AS surcharge__congestion,
      TRY_CAST(rec->'surcharge'->>'airport' AS DOUBLE) AS surcharge__airport
    FROM ({_RECORDS})"""

SPLIT_RIDE_CHILDREN_SQL = f"""
    SELECT rec->>'record_hash' AS record_hash, CAST(i AS INTEGER) AS list_index,
      json_extract_string(rec, '$.passengers[' || CAST(i AS VARCHAR) || '].name') AS name,
      TRY_CAST(json_extract_string(rec, '$.passengers[' || CAST(i AS VARCHAR) || '].rating') AS DOUBLE) AS rating
    FROM ({_RECORDS}), range(0, CAST(coalesce(json_array_length(rec, '$.passengers'), 0) AS BIGINT)) AS t(i)"""

EVOLVE_RIDE_SCHEMA_SQL = FLATTEN_RIDE_RECORDS_SQL
