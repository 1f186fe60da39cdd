"""Reference SQL of the tip model's input tables, run on DuckDB over the delivered tables."""

TIP_FEATURES_SQL = """
    SELECT CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
           CAST(PULocationID AS VARCHAR) AS PULocationID, CAST(DOLocationID AS VARCHAR) AS DOLocationID,
           CAST(payment_type AS VARCHAR) AS payment_type, fare_amount, tolls_amount, tip_amount
    FROM yellow_trips WHERE fare_amount IS NOT NULL AND fare_amount <> 0"""

_L = f"SELECT * FROM ({TIP_FEATURES_SQL}) WHERE tip_amount IS NOT NULL"


def _numeric(c: str) -> str:
    return (f"SELECT '{c}' AS input_column, CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max, "
            f"avg({c}) AS mean, stddev_samp({c}) AS stddev, CAST(NULL AS BIGINT) AS category_count, "
            f"count_if({c} IS NULL) AS null_count FROM l")


def _categorical(c: str) -> str:
    return (f"SELECT '{c}', NULL, NULL, NULL, NULL, count(DISTINCT {c}), count_if({c} IS NULL) FROM l")


FEATURE_INFO_SQL = f"""
    WITH l AS ({_L})
    {' UNION ALL '.join([_numeric(c) for c in ('passenger_count', 'trip_distance', 'fare_amount', 'tolls_amount')]
                        + [_categorical(c) for c in ('PULocationID', 'DOLocationID', 'payment_type')])}"""
