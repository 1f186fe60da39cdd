"""Reference SQL of the revenue restatements, run on DuckDB over the delivered tables."""

from tripmart import feeds
from tripmart.plans.loading_sql import backfill_sql

_ADDED = " UNION ALL ".join(f"""
      SELECT '{f.name}' AS feed, filename, CAST(date_trunc('month', {f.pickup}) AS TIMESTAMP) AS revenue_month,
             {f.pickup_location} AS revenue_zone, count(*) AS trips,
             sum(CAST(round(CAST(total_amount AS DECIMAL(28,10)), 2) AS DECIMAL(28,2))) AS revenue
      FROM ({backfill_sql(f.name)}) GROUP BY ALL""" for f in (feeds.YELLOW, feeds.GREEN))

RESTATE_REVENUE_SQL = f"""
    SELECT feed, filename, revenue_month, revenue_zone,
           CAST(coalesce(sum(trips) OVER earlier, 0) AS BIGINT) AS trips_before, CAST(sum(trips) OVER so_far AS BIGINT) AS trips_after,
           sum(revenue) OVER earlier AS revenue_before, sum(revenue) OVER so_far AS revenue_after
    FROM ({_ADDED})
    WINDOW earlier AS (PARTITION BY feed, revenue_month, revenue_zone ORDER BY filename ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           so_far AS (PARTITION BY feed, revenue_month, revenue_zone ORDER BY filename ROWS UNBOUNDED PRECEDING)"""
