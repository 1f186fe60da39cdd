"""Reference SQL of the message stream jobs, run on DuckDB over the stored message table."""

DECODED_SQL = """
    SELECT event_key, event_ts,
      TRY_CAST(json_extract_string(event_value, '$.trip_id') AS BIGINT) AS trip_id,
      json_extract_string(event_value, '$.service') AS service,
      TRY_CAST(json_extract_string(event_value, '$.vendor_id') AS INTEGER) AS vendor_id,
      TRY_STRPTIME(json_extract_string(event_value, '$.pickup_datetime'), '%Y-%m-%d %H:%M:%S') AS pickup_datetime,
      TRY_CAST(json_extract_string(event_value, '$.pulocation_id') AS INTEGER) AS pulocation_id,
      TRY_CAST(json_extract_string(event_value, '$.total_amount') AS DOUBLE) AS total_amount,
      CAST(json_extract(event_value, '$.tags') AS VARCHAR[]) AS tags
    FROM trip_events WHERE json_valid(event_value) AND json_type(event_value) = 'OBJECT'"""

STREAM_TRIP_EVENTS_SQL = DECODED_SQL

STREAM_DEDUP_EVENTS_SQL = f"""
    SELECT event_key, event_ts, trip_id, service, vendor_id, pickup_datetime, pulocation_id, total_amount, tags
    FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY event_ts NULLS FIRST,
            event_key NULLS FIRST, service NULLS FIRST, vendor_id NULLS FIRST, pickup_datetime NULLS FIRST,
            pulocation_id NULLS FIRST, total_amount NULLS FIRST) AS rn
          FROM ({DECODED_SQL}) WHERE trip_id IS NOT NULL)
    WHERE rn = 1"""

STREAM_ENRICH_ZONES_SQL = f"""
    SELECT d.event_key, d.event_ts, d.trip_id, d.service, d.vendor_id, d.pickup_datetime, d.pulocation_id,
           d.total_amount, z.borough AS pickup_borough, z.zone AS pickup_zone
    FROM ({DECODED_SQL}) d JOIN taxi_zones z ON d.pulocation_id = z.locationid
    WHERE z.borough <> 'Unknown'"""
