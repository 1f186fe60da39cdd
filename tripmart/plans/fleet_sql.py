"""Reference SQL of the fleet jobs, run on DuckDB over the delivered tables."""

from tripmart import feeds


def _trips(*names: str) -> str:
    parts = []
    for f in map(feeds.feed, names):
        vendor = f"coalesce({f.vendor}, '')" if f.vendor == "dispatching_base_num" else f.vendor
        parts.append(f"""
      SELECT '{f.name}' AS service_type, pickup, dropoff, pu, d_o FROM (
        SELECT DISTINCT {vendor} AS vendor, {f.pickup} AS pickup, {f.dropoff} AS dropoff,
               {f.pickup_location} AS pu, {f.dropoff_location} AS d_o FROM {f.table})""")
    return " UNION ALL ".join(parts)


# Trips under way are counted anew at every instant at which one starts.
PEAK_TRIPS_UNDERWAY_SQL = f"""
    WITH t AS (SELECT * FROM ({_trips(*feeds.FEEDS)})
               WHERE dropoff > pickup AND dropoff - pickup <= INTERVAL 24 HOUR),
    d AS (SELECT service_type, CAST(pickup AS DATE) AS trip_date, pickup AS a, dropoff AS b FROM t
          UNION ALL
          SELECT service_type, CAST(dropoff AS DATE), CAST(CAST(dropoff AS DATE) AS TIMESTAMP), dropoff FROM t
          WHERE CAST(dropoff AS DATE) > CAST(pickup AS DATE) AND dropoff > CAST(CAST(dropoff AS DATE) AS TIMESTAMP)),
    s AS (SELECT DISTINCT service_type, trip_date, a AS moment FROM d),
    n AS (SELECT s.service_type, s.trip_date, s.moment, count(*) AS trips FROM s JOIN d
          ON s.service_type = d.service_type AND s.trip_date = d.trip_date AND d.a <= s.moment AND s.moment < d.b GROUP BY ALL)
    SELECT service_type, trip_date, trips AS peak_trips, moment AS peak_at FROM n
    QUALIFY row_number() OVER (PARTITION BY service_type, trip_date ORDER BY trips DESC, moment) = 1"""

NEXT_FARE_WAIT_SQL = f"""
    WITH t AS ({_trips("yellow", "green")}),
    p AS (SELECT DISTINCT service_type, pu, pickup FROM t WHERE pickup IS NOT NULL AND pu IS NOT NULL),
    d AS (SELECT service_type, locationid, zone, dropoff FROM t JOIN taxi_zones ON locationid = d_o WHERE dropoff > pickup)
    SELECT d.service_type, locationid, zone, hour(dropoff) AS dropoff_hour, count(*) AS dropoffs,
           quantile_cont(date_diff('microsecond', dropoff, p.pickup) / 6e7, 0.5) AS median_wait_minutes
    FROM d ASOF LEFT JOIN p ON d.service_type = p.service_type AND d.locationid = p.pu AND d.dropoff < p.pickup
    GROUP BY ALL"""

SHARED_RIDE_POTENTIAL_SQL = f"""
    WITH t AS (SELECT * FROM ({_trips("yellow", "green")}) WHERE pickup IS NOT NULL AND pu IS NOT NULL AND d_o IS NOT NULL),
    s AS (SELECT *, coalesce(pickup > lag(pickup) OVER w + INTERVAL 5 MINUTE, true) AS starts
          FROM t WINDOW w AS (PARTITION BY pu, d_o ORDER BY pickup)),
    r AS (SELECT pu, d_o, sum(CAST(starts AS INT)) OVER (PARTITION BY pu, d_o ORDER BY pickup ROWS UNBOUNDED PRECEDING) AS run FROM s),
    n AS (SELECT pu, d_o, run, count(*) AS trips FROM r GROUP BY ALL)
    SELECT pu AS pickup_locationid, d_o AS dropoff_locationid, any_value(a.zone) AS pickup_zone, any_value(b.zone) AS dropoff_zone,
           CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(trips // 2) AS BIGINT) AS shared_pairs
    FROM n LEFT JOIN taxi_zones a ON a.locationid = pu LEFT JOIN taxi_zones b ON b.locationid = d_o GROUP BY pu, d_o"""
