"""Reference SQL of the register jobs, run on DuckDB over the delivered tables."""

_TRACKED = "base_name, dba_name, license_status, borough, fleet_size, phone"
_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in _TRACKED.split(", "))

_ROWS = f"""
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY base_num, snapshot_date ORDER BY {_ORDER}) AS rn
                   FROM (SELECT DISTINCT base_num, snapshot_date, {_TRACKED} FROM base_registry))
    WHERE rn = 1"""

UPSERT_BASE_REGISTRY_SQL = f"""
    SELECT base_num, snapshot_date, {_TRACKED} FROM (
      SELECT *, row_number() OVER (PARTITION BY base_num ORDER BY snapshot_date DESC) AS latest FROM ({_ROWS}))
    WHERE latest = 1"""

SCD2_BASE_REGISTRY_SQL = f"""
    WITH r AS ({_ROWS}),
    d AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date,
                 lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_global
          FROM (SELECT DISTINCT snapshot_date FROM r)),
    x AS (SELECT r.*, d.next_date, d.prev_global,
            lag(r.snapshot_date) OVER w AS prev_date,
            (lag(base_name) OVER w IS NOT DISTINCT FROM base_name
             AND lag(dba_name) OVER w IS NOT DISTINCT FROM dba_name
             AND lag(license_status) OVER w IS NOT DISTINCT FROM license_status
             AND lag(borough) OVER w IS NOT DISTINCT FROM borough
             AND lag(fleet_size) OVER w IS NOT DISTINCT FROM fleet_size
             AND lag(phone) OVER w IS NOT DISTINCT FROM phone) AS same
          FROM r JOIN d USING (snapshot_date)
          WINDOW w AS (PARTITION BY base_num ORDER BY snapshot_date)),
    s AS (SELECT *, CASE WHEN prev_date IS NULL OR prev_date <> prev_global OR NOT same THEN 1 ELSE 0 END AS st
          FROM x),
    v AS (SELECT *, sum(st) OVER (PARTITION BY base_num ORDER BY snapshot_date
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM s),
    g AS (SELECT base_num, version, min(snapshot_date) AS valid_from, max(snapshot_date) AS last_date
          FROM v GROUP BY 1, 2)
    SELECT g.base_num, v.base_name, v.dba_name, v.license_status, v.borough, v.fleet_size, v.phone,
           g.valid_from, d.next_date AS valid_to
    FROM g JOIN v ON g.base_num = v.base_num AND v.snapshot_date = g.last_date
           JOIN d ON d.snapshot_date = g.last_date"""


def _history_sql(rows_sql: str) -> str:
    return SCD2_BASE_REGISTRY_SQL.replace(_ROWS, rows_sql)


_NORMALISED_ROWS = _ROWS.replace(
    "FROM (SELECT DISTINCT base_num, snapshot_date,",
    "FROM (SELECT DISTINCT upper(trim(base_num)) AS base_num, snapshot_date,")

MONTHLY_BASE_TRIPS_SQL = f"""
    WITH h AS ({_history_sql(_NORMALISED_ROWS)}),
    t AS (SELECT upper(trim(dispatching_base_num)) AS base_num, CAST(pickup_datetime AS DATE) AS day,
                 strftime(pickup_datetime, '%Y-%m') AS pickup_month
          FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
    SELECT t.pickup_month, t.base_num, h.license_status, count(*) AS trips
    FROM t LEFT JOIN h ON t.base_num = h.base_num AND t.day >= h.valid_from
                       AND (h.valid_to IS NULL OR t.day < h.valid_to)
    GROUP BY 1, 2, 3"""
