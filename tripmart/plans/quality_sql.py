"""Reference SQL of the data checks, run on DuckDB over the delivered tables."""

from tripmart.plans.warehouse_sql import (FACT_TRIPS_SQL, MONTHLY_ZONE_REVENUE_SQL, STAGE_FHV_SQL,
                                          STAGE_GREEN_SQL, STAGE_YELLOW_SQL)

CHECK_UNIQUE_TRIPID_SQL = f"""
    SELECT vendorid, pickup_datetime, count(*) AS occurrences FROM ({FACT_TRIPS_SQL})
    WHERE tripid IS NOT NULL GROUP BY tripid, vendorid, pickup_datetime HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = f"""
    SELECT 'stage_green' AS model, 'tripid' AS column_name, count_if(tripid IS NULL) AS failures
      FROM ({STAGE_GREEN_SQL})
    UNION ALL SELECT 'stage_yellow', 'tripid', count_if(tripid IS NULL) FROM ({STAGE_YELLOW_SQL})
    UNION ALL SELECT 'stage_fhv', 'tripid', count_if(tripid IS NULL) FROM ({STAGE_FHV_SQL})
    UNION ALL SELECT 'stage_fhv', 'dispatching_base_num', count_if(dispatching_base_num IS NULL)
      FROM ({STAGE_FHV_SQL})
    UNION ALL SELECT 'monthly_zone_revenue', 'revenue_monthly_total_amount',
      count_if(revenue_monthly_total_amount IS NULL) FROM ({MONTHLY_ZONE_REVENUE_SQL})"""


def _rel(model: str, sql: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{c}' AS column_name, {c} AS value, count(*) AS rows FROM ({sql}) s
            WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT locationid FROM taxi_zones) GROUP BY {c}"""
        for c in ("pickup_locationid", "dropoff_locationid"))


CHECK_ZONE_RELATIONSHIP_SQL = " UNION ALL ".join([
    _rel("stage_green", STAGE_GREEN_SQL), _rel("stage_yellow", STAGE_YELLOW_SQL), _rel("stage_fhv", STAGE_FHV_SQL)])

CHECK_PAYMENT_TYPE_VALUES_SQL = f"""
    SELECT 'stage_green' AS model, payment_type AS value, count(*) AS rows FROM ({STAGE_GREEN_SQL})
    WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type
    UNION ALL
    SELECT 'stage_yellow', payment_type, count(*) FROM ({STAGE_YELLOW_SQL})
    WHERE payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6) GROUP BY payment_type"""


def _count(model_sql: str, model: str, column: str, check: str, severity: str, cond: str) -> str:
    return (f"SELECT '{model}' AS model, '{column}' AS column_name, '{check}' AS \"check\", "
            f"'{severity}' AS severity, count(*) AS failures FROM ({model_sql}) WHERE {cond}")


def _unique(model_sql: str, model: str) -> str:
    return (f"SELECT '{model}' AS model, 'tripid' AS column_name, 'unique' AS \"check\", 'warn' AS severity, "
            f"count(*) AS failures FROM (SELECT tripid FROM ({model_sql}) "
            f"WHERE tripid IS NOT NULL GROUP BY tripid HAVING count(*) > 1)")


_REL = "{c} IS NOT NULL AND {c} NOT IN (SELECT locationid FROM taxi_zones)"

_PARTS = []
for _m, _sql in (("stage_green", STAGE_GREEN_SQL), ("stage_yellow", STAGE_YELLOW_SQL)):
    _PARTS += [_unique(_sql, _m), _count(_sql, _m, "tripid", "not_null", "warn", "tripid IS NULL"),
               _count(_sql, _m, "pickup_locationid", "relationships", "warn", _REL.format(c="pickup_locationid")),
               _count(_sql, _m, "dropoff_locationid", "relationships", "warn", _REL.format(c="dropoff_locationid")),
               _count(_sql, _m, "payment_type", "accepted_values", "warn",
                      "payment_type IS NOT NULL AND payment_type NOT IN (1, 2, 3, 4, 5, 6)")]
_PARTS += [_unique(STAGE_FHV_SQL, "stage_fhv"),
           _count(STAGE_FHV_SQL, "stage_fhv", "tripid", "not_null", "warn", "tripid IS NULL"),
           _count(STAGE_FHV_SQL, "stage_fhv", "dispatching_base_num", "not_null", "warn",
                  "dispatching_base_num IS NULL"),
           _count(STAGE_FHV_SQL, "stage_fhv", "pickup_locationid", "relationships", "warn",
                  _REL.format(c="pickup_locationid")),
           _count(STAGE_FHV_SQL, "stage_fhv", "dropoff_locationid", "relationships", "warn",
                  _REL.format(c="dropoff_locationid")),
           _count(MONTHLY_ZONE_REVENUE_SQL, "monthly_zone_revenue", "revenue_monthly_total_amount", "not_null",
                  "error", "revenue_monthly_total_amount IS NULL")]

QUALITY_REPORT_SQL = f"""
    SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status
    FROM ({' UNION ALL '.join(_PARTS)})"""
