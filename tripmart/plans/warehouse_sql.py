"""Reference SQL of the warehouse models, for checking the DataFrame jobs against another engine.

The statements run on DuckDB over the delivered tables registered as views
under their own names.  Survivors of deduplication are chosen as in
``deduplicate``: the row whose remaining columns, compared in order with NULL
lowest, are greatest.  Keys are hashed from the same text as in ``surrogate_key``.
"""

from __future__ import annotations

from tripmart import feeds


def _ts(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')"


def _skey(parts: list[str]) -> str:
    inner = ", ".join(f"coalesce({p}, chr(1))" for p in parts)
    return f"md5(concat_ws(chr(31), {inner}))"


def _fkey(parts: list[str]) -> str:
    inner = ", ".join(f"coalesce({p}, '')" for p in parts)
    return f"md5(concat_ws(chr(31), {inner}))"


def _stage_taxi_sql(f: feeds.Feed, trip_type: str | None, ehail: str | None) -> str:
    keys = [f.vendor, f.pickup]
    rest = [c for c in f.column_names if c not in keys]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in rest)

    def money(c: str) -> str:
        return f"TRY_CAST({c} AS DECIMAL(18,2))"

    pay = "coalesce(CAST(payment_type AS INTEGER), 0)"
    return f"""
    SELECT
      {_skey([f"CAST({f.vendor} AS VARCHAR)", _ts(f.pickup)])} AS tripid,
      CAST({f.vendor} AS INTEGER) AS vendorid,
      CAST(RatecodeID AS INTEGER) AS ratecodeid,
      CAST({f.pickup_location} AS INTEGER) AS pickup_locationid,
      CAST({f.dropoff_location} AS INTEGER) AS dropoff_locationid,
      {f.pickup} AS pickup_datetime,
      {f.dropoff} AS dropoff_datetime,
      store_and_fwd_flag,
      CAST(passenger_count AS INTEGER) AS passenger_count,
      {money('trip_distance')} AS trip_distance,
      {trip_type or 'CAST(trip_type AS INTEGER)'} AS trip_type,
      {money('fare_amount')} AS fare_amount,
      {money('extra')} AS extra,
      {money('mta_tax')} AS mta_tax,
      {money('tip_amount')} AS tip_amount,
      {money('tolls_amount')} AS tolls_amount,
      {ehail or money('ehail_fee')} AS ehail_fee,
      {money('improvement_surcharge')} AS improvement_surcharge,
      {money('total_amount')} AS total_amount,
      {pay} AS payment_type,
      CASE {pay} WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
        WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' ELSE 'EMPTY' END
        AS payment_type_description
    FROM (
      SELECT *, row_number() OVER (PARTITION BY {f.vendor}, {f.pickup} ORDER BY {order}) AS rn
      FROM {f.table} WHERE {f.vendor} IS NOT NULL
    ) WHERE rn = 1"""


STAGE_GREEN_SQL = _stage_taxi_sql(feeds.GREEN, None, None)
STAGE_YELLOW_SQL = _stage_taxi_sql(feeds.YELLOW, "CAST(1 AS INTEGER)", "CAST(0 AS DECIMAL(18,2))")

STAGE_FHV_SQL = f"""
    SELECT
      {_skey(["dispatching_base_num", _ts("pickup_datetime"), "CAST(PUlocationID AS VARCHAR)",
              _ts("dropOff_datetime"), "CAST(DOlocationID AS VARCHAR)"])} AS tripid,
      dispatching_base_num,
      CAST(PUlocationID AS INTEGER) AS pickup_locationid,
      CAST(DOlocationID AS INTEGER) AS dropoff_locationid,
      Affiliated_base_number AS affiliated_base_number,
      pickup_datetime,
      dropOff_datetime AS dropoff_datetime,
      CAST(SR_Flag AS INTEGER) AS sr_flag
    FROM fhv_trips WHERE dispatching_base_num IS NOT NULL"""

DIM_ZONES_SQL = """
    SELECT CAST(locationid AS INTEGER) AS locationid, borough, zone,
           replace(service_zone, 'Boro', 'Green') AS service_zone
    FROM taxi_zones"""

FACT_TRIPS_SQL = f"""
    WITH g AS ({STAGE_GREEN_SQL}), y AS ({STAGE_YELLOW_SQL}), z AS ({DIM_ZONES_SQL}),
    u AS (SELECT *, 'Green' AS service_type FROM g UNION ALL SELECT *, 'Yellow' AS service_type FROM y),
    k AS (SELECT * FROM z WHERE borough <> 'Unknown')
    SELECT u.tripid, u.vendorid, u.service_type, u.ratecodeid,
      u.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
      u.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
      u.pickup_datetime, u.dropoff_datetime,
      CAST(year(u.pickup_datetime) AS INTEGER) AS pickup_year,
      'Q' || CAST(quarter(u.pickup_datetime) AS VARCHAR) AS pickup_quarter,
      CAST(month(u.pickup_datetime) AS INTEGER) AS pickup_month,
      u.store_and_fwd_flag, u.passenger_count, u.trip_distance, u.trip_type, u.fare_amount,
      u.extra, u.mta_tax, u.tip_amount, u.tolls_amount, u.ehail_fee, u.improvement_surcharge,
      u.total_amount, u.payment_type, u.payment_type_description
    FROM u JOIN k pz ON u.pickup_locationid = pz.locationid
           JOIN k dz ON u.dropoff_locationid = dz.locationid"""

FACT_FHV_TRIPS_SQL = f"""
    WITH s AS ({STAGE_FHV_SQL}), z AS ({DIM_ZONES_SQL}),
    k AS (SELECT * FROM z WHERE borough <> 'Unknown'),
    d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tripid ORDER BY
            dispatching_base_num DESC NULLS LAST, pickup_locationid DESC NULLS LAST,
            dropoff_locationid DESC NULLS LAST, affiliated_base_number DESC NULLS LAST,
            pickup_datetime DESC NULLS LAST, dropoff_datetime DESC NULLS LAST,
            sr_flag DESC NULLS LAST) AS rn FROM s) WHERE rn = 1)
    SELECT d.tripid, d.dispatching_base_num, 'fhv' AS service_type,
      d.pickup_locationid, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
      d.dropoff_locationid, dz.borough AS dropoff_borough, dz.zone AS dropoff_zone,
      d.affiliated_base_number, d.pickup_datetime, d.dropoff_datetime,
      CAST(year(d.pickup_datetime) AS INTEGER) AS pickup_year,
      'Q' || CAST(quarter(d.pickup_datetime) AS VARCHAR) AS pickup_quarter,
      CAST(month(d.pickup_datetime) AS INTEGER) AS pickup_month, d.sr_flag
    FROM d JOIN k pz ON d.pickup_locationid = pz.locationid
           JOIN k dz ON d.dropoff_locationid = dz.locationid"""

MONTHLY_ZONE_REVENUE_SQL = f"""
    WITH f AS ({FACT_TRIPS_SQL})
    SELECT pickup_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
      service_type,
      CAST(sum(fare_amount) AS DECIMAL(28,2)) AS revenue_monthly_fare,
      CAST(sum(extra) AS DECIMAL(28,2)) AS revenue_monthly_extra,
      CAST(sum(mta_tax) AS DECIMAL(28,2)) AS revenue_monthly_mta_tax,
      CAST(sum(tip_amount) AS DECIMAL(28,2)) AS revenue_monthly_tip_amount,
      CAST(sum(tolls_amount) AS DECIMAL(28,2)) AS revenue_monthly_tolls_amount,
      CAST(sum(ehail_fee) AS DECIMAL(28,2)) AS revenue_monthly_ehail_fee,
      CAST(sum(improvement_surcharge) AS DECIMAL(28,2)) AS revenue_monthly_improvement_surcharge,
      CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue_monthly_total_amount,
      count(*) AS total_monthly_trips,
      CAST(sum(passenger_count) AS DOUBLE) / count(passenger_count) AS avg_monthly_passenger_count,
      CAST(sum(trip_distance) AS DOUBLE) / count(trip_distance) AS avg_monthly_trip_distance
    FROM f GROUP BY 1, 2, 3"""


def _quarterly_revenue_sql(first_year: int = 2019, last_year: int = 2020) -> str:
    return f"""
    WITH f AS ({FACT_TRIPS_SQL}),
    q AS (SELECT pickup_year, pickup_quarter,
            CAST(pickup_year AS VARCHAR) || '_' || pickup_quarter AS year_quarter, service_type,
            CAST(sum(total_amount) AS DECIMAL(28,2)) AS quarterly_revenue
          FROM f WHERE pickup_year BETWEEN {first_year} AND {last_year} GROUP BY 1, 2, 3, 4)
    SELECT *, lag(quarterly_revenue) OVER w AS last_quarterly_revenue,
              lag(year_quarter) OVER w AS last_quarterly_revenue_year_quarter
    FROM q WINDOW w AS (PARTITION BY service_type, pickup_quarter ORDER BY pickup_year)"""


QUARTERLY_REVENUE_SQL = _quarterly_revenue_sql()

QUARTERLY_GROWTH_SQL = f"""
    SELECT *, CASE WHEN last_quarterly_revenue IS NULL OR last_quarterly_revenue = 0 THEN NULL
      ELSE (CAST(quarterly_revenue AS DOUBLE) - CAST(last_quarterly_revenue AS DOUBLE))
           / CAST(last_quarterly_revenue AS DOUBLE) END AS percent_change
    FROM ({QUARTERLY_REVENUE_SQL})
    ORDER BY service_type ASC NULLS LAST, percent_change ASC NULLS FIRST, pickup_year, pickup_quarter"""


def _fare_percentiles_sql(first_year: int = 2019, last_year: int = 2020) -> str:
    return f"""
    WITH f AS ({FACT_TRIPS_SQL}),
    v AS (SELECT pickup_year, pickup_month, service_type, fare_amount,
                 CAST(fare_amount AS DOUBLE) AS fare FROM f
          WHERE fare_amount > 0 AND trip_distance > 0
            AND lower(payment_type_description) IN ('cash', 'credit card')
            AND pickup_year BETWEEN {first_year} AND {last_year})
    SELECT pickup_year, pickup_month, service_type, min(fare) AS min_fare_amount,
      CAST(sum(fare_amount) AS DOUBLE) / count(fare_amount) AS avg_fare_amount,
      quantile_cont(fare, 0.5) AS p50, quantile_cont(fare, 0.9) AS p90,
      quantile_cont(fare, 0.95) AS p95, quantile_cont(fare, 0.97) AS p97,
      max(fare) AS max_fare_amount
    FROM v GROUP BY 1, 2, 3"""


MONTHLY_FARE_PERCENTILES_SQL = _fare_percentiles_sql()

FARE_PERCENTILES_FOR_MONTH_SQL = f"""
    SELECT * FROM ({MONTHLY_FARE_PERCENTILES_SQL}) WHERE pickup_year = 2020 AND pickup_month = 4
    ORDER BY service_type"""

ROUTE_DURATION_PERCENTILES_SQL = f"""
    WITH f AS ({FACT_FHV_TRIPS_SQL}),
    d AS (SELECT *, CAST(date_diff('second', pickup_datetime, dropoff_datetime) AS BIGINT) AS duration
          FROM f)
    SELECT pickup_year, pickup_month, pickup_zone, dropoff_zone, count(*) AS num_obs,
      min(duration) AS min_trip_duration_sec, avg(CAST(duration AS DOUBLE)) AS avg_trip_duration_sec,
      quantile_cont(CAST(duration AS DOUBLE), 0.5) AS p50,
      quantile_cont(CAST(duration AS DOUBLE), 0.9) AS p90,
      quantile_cont(CAST(duration AS DOUBLE), 0.95) AS p95,
      quantile_cont(CAST(duration AS DOUBLE), 0.97) AS p97,
      max(duration) AS max_trip_duration_sec
    FROM d GROUP BY pickup_year, pickup_month, pickup_locationid, dropoff_locationid,
      pickup_zone, dropoff_zone"""

MONTHLY_REVENUE_REPORT_SQL = """
    WITH u AS (
      SELECT PULocationID, lpep_pickup_datetime AS pickup_datetime, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
        passenger_count, trip_distance, 'green' AS service_type FROM green_trips
      UNION ALL
      SELECT PULocationID, tpep_pickup_datetime, fare_amount, extra, mta_tax,
        tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
        passenger_count, trip_distance, 'yellow' FROM yellow_trips)
    SELECT CAST(PULocationID AS INTEGER) AS revenue_zone,
      CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month, service_type,
      sum(fare_amount) AS revenue_monthly_fare, sum(extra) AS revenue_monthly_extra,
      sum(mta_tax) AS revenue_monthly_mta_tax, sum(tip_amount) AS revenue_monthly_tip_amount,
      sum(tolls_amount) AS revenue_monthly_tolls_amount,
      sum(improvement_surcharge) AS revenue_monthly_improvement_surcharge,
      sum(total_amount) AS revenue_monthly_total_amount,
      sum(congestion_surcharge) AS revenue_monthly_congestion_surcharge,
      avg(passenger_count) AS avg_monthly_passenger_count,
      avg(trip_distance) AS avg_monthly_trip_distance
    FROM u GROUP BY 1, 2, 3"""


def _hourly_sql(feed: str, since: str = "2020-01-01 00:00:00") -> str:
    f = feeds.feed(feed)
    return f"""
    SELECT date_trunc('hour', {f.pickup}) AS hour, CAST({f.pickup_location} AS INTEGER) AS zone,
      sum(total_amount) AS amount, count(*) AS number_records
    FROM {f.table} WHERE {f.pickup} >= TIMESTAMP '{since}' GROUP BY 1, 2"""


HOURLY_ZONE_REVENUE_SQL = _hourly_sql("green")

HOURLY_REVENUE_BY_SERVICE_SQL = f"""
    WITH g AS ({_hourly_sql('green')}), y AS ({_hourly_sql('yellow')}),
    j AS (SELECT coalesce(g.hour, y.hour) AS hour, coalesce(g.zone, y.zone) AS zone,
            g.amount AS green_amount, g.number_records AS green_number_records,
            y.amount AS yellow_amount, y.number_records AS yellow_number_records
          FROM g FULL OUTER JOIN y ON g.hour = y.hour AND g.zone = y.zone)
    SELECT j.hour, j.zone AS zone_id, green_amount, green_number_records, yellow_amount,
      yellow_number_records, z.zone AS zone_name, z.borough, z.service_zone
    FROM j JOIN taxi_zones z ON j.zone = z.locationid"""

HOURLY_REVENUE_BY_BOROUGH_SQL = f"""
    SELECT date_trunc('hour', pickup_datetime) AS hour, pickup_borough, service_type,
      CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue, count(*) AS trips
    FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2, 3"""


def _trips_once_sql(name: str) -> str:
    f = feeds.feed(name)
    return f"""
    SELECT DISTINCT '{name}' AS service_type, coalesce(CAST({f.vendor} AS VARCHAR), '') AS operator, {f.pickup} AS pickup,
      {f.dropoff} AS dropoff, CAST({f.pickup_location} AS BIGINT) AS id, {f.dropoff_location} AS dropoff_id
    FROM {f.table}"""


SERVICE_MARKET_SHARE_SQL = f"""
    WITH t AS ({" UNION ALL ".join(_trips_once_sql(n) for n in ("yellow", "green", "fhv", "hvfhv"))}),
    c AS (SELECT CAST(date_trunc('month', pickup) AS TIMESTAMP) AS pickup_month, id, service_type, count(*) AS trips
          FROM t GROUP BY 1, 2, 3)
    SELECT pickup_month, c.id AS pickup_locationid, z.borough AS pickup_borough, z.zone AS pickup_zone, service_type, trips,
      trips / sum(trips) OVER (PARTITION BY pickup_month, c.id) AS share
    FROM c LEFT JOIN taxi_zones z ON c.id = z.locationid"""


def _raw_steps_sql(service: str) -> str:
    f = feeds.feed(service.lower())
    return f"""
    SELECT '{service}' AS service_type, CAST(date_trunc('month', {f.pickup}) AS TIMESTAMP) AS pickup_month,
      count(*) AS raw_trips, count(*) FILTER ({f.vendor} IS NULL) AS without_vendor,
      count(*) FILTER ({f.vendor} IS NOT NULL AND place > 1) AS repeated
    FROM (SELECT *, row_number() OVER (PARTITION BY {f.vendor}, {f.pickup}) AS place FROM {f.table}) GROUP BY 1, 2"""


RECONCILE_WAREHOUSE_SQL = f"""
    WITH r AS ({_raw_steps_sql("Green")} UNION ALL {_raw_steps_sql("Yellow")}),
    f AS (SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month, count(*) AS n,
            CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM ({FACT_TRIPS_SQL}) GROUP BY 1, 2)
    SELECT r.*, raw_trips - without_vendor - repeated - coalesce(n, 0) AS unknown_zone, coalesce(n, 0) AS fact_rows,
      coalesce(n, 0) AS mart_trips, revenue AS fact_revenue, revenue AS mart_revenue
    FROM r LEFT JOIN f ON r.service_type = f.service_type AND r.pickup_month IS NOT DISTINCT FROM f.pickup_month"""
