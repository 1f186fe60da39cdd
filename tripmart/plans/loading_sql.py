"""Reference SQL of the load jobs, run on DuckDB over the delivered tables."""

from tripmart import feeds


def _fingerprint(f: feeds.Feed) -> str:
    parts = []
    for c in f.fingerprint_columns:
        text = f"strftime({c}, '%Y-%m-%d %H:%M:%S.%f')" if "datetime" in c.lower() else f"CAST({c} AS VARCHAR)"
        parts.append(f"coalesce({text}, '')")
    return f"md5(concat_ws(chr(31), {', '.join(parts)}))"


def _cols(f: feeds.Feed) -> str:
    return ", ".join(f.column_names)


def month_load_sql(feed: str, year: int = 2019, month: int = 3) -> str:
    """The target after loading one month into an empty target (a second load adds nothing)."""
    f = feeds.feed(feed)
    return f"""
    SELECT {_fingerprint(f)} AS unique_row_id, filename, {_cols(f)}
    FROM {f.table} WHERE filename = '{f.file_name(year, month)}'"""


def backfill_sql(feed: str) -> str:
    """Per fingerprint, the rows of the earliest file holding it."""
    f = feeds.feed(feed)
    return f"""
    SELECT unique_row_id, filename, {_cols(f)} FROM (
      SELECT *, min(filename) OVER (PARTITION BY unique_row_id) AS first_file
      FROM (SELECT {_fingerprint(f)} AS unique_row_id, * FROM {f.table}))
    WHERE filename = first_file"""


LOAD_YELLOW_MONTH_SQL = month_load_sql("yellow")
LOAD_GREEN_MONTH_SQL = month_load_sql("green")
LOAD_FHV_MONTH_SQL = month_load_sql("fhv")
BACKFILL_TRIPS_SQL = backfill_sql("yellow")

LOAD_AUDIT_SQL = f"""
    SELECT regexp_extract(filename, '[0-9]+') AS year, count(*) AS num_obs,
           count(DISTINCT unique_row_id) AS distinct_obs
    FROM ({BACKFILL_TRIPS_SQL}) WHERE filename LIKE '%yellow_tripdata_2020%' GROUP BY 1"""
