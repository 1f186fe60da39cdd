"""Reference SQL of the product and log jobs, run on DuckDB over the delivered tables."""

_PRODUCTS = """
    SELECT download_id, CAST(i - 1 AS INTEGER) AS position,
           json_extract(body, '$.products[' || CAST(i - 1 AS VARCHAR) || ']') AS p
    FROM product_catalogs,
         range(1, CAST(json_array_length(json_extract(body, '$.products')) AS BIGINT) + 1) AS t(i)"""

PROJECT_PRODUCTS_DEFAULT_SQL = f"""
    SELECT download_id, position,
      CASE WHEN json_type(p, '$.brand') IS NULL THEN 'N/A' ELSE p->>'brand' END AS brand,
      CASE WHEN json_type(p, '$.price') IS NULL THEN 'N/A' ELSE p->>'price' END AS price
    FROM ({_PRODUCTS})"""

AVERAGE_PRICE_BY_BRAND_SQL = f"""
    SELECT brand, CAST(round(avg(TRY_CAST(price AS DECIMAL(38,10))), 2) AS DECIMAL(18,2)) AS avg_price
    FROM ({PROJECT_PRODUCTS_DEFAULT_SQL}) GROUP BY brand
    ORDER BY avg_price DESC NULLS LAST, brand ASC NULLS LAST"""

PARSE_RAGGED_LOG_SQL = """
    SELECT line_no, line->>'user' AS "user", line->>'action' AS action,
           TRY_CAST(line->>'amount' AS DOUBLE) AS amount
    FROM service_log WHERE json_valid(line) AND json_type(line) = 'OBJECT'"""

SCAN_LOG_LINES_SQL = """
    SELECT line_no, line FROM service_log WHERE contains(line, 'ERROR')"""

WORD_COUNT_LOG_SQL = """
    SELECT word, count(*) AS count
    FROM (SELECT unnest(regexp_split_to_array(line, '[ \\t\\n\\x0B\\f\\r]+')) AS word FROM service_log)
    WHERE word <> '' GROUP BY word"""
