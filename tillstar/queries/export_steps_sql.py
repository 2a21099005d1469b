"""DuckDB reference queries for the individual profiling and cleaning steps."""

from tillstar.queries.common_sql import (
    CLEAN_LINES,
    VALID_POSTAL_CODE,
    parse_day_first_date,
    missing,
)
from tillstar.queries.exports_sql import CLEAN_SALES_EXPORT
from tillstar.schemas import EXPORT_FIELDS, FACT_SALES

CLEAN_SALES = CLEAN_SALES_EXPORT

CSV_SINK = "SELECT * FROM raw_order_lines"

CSV_VERIFY = f"""
SELECT column_name, n AS row_count, 26 AS column_count, n AS present_count
FROM (DESCRIBE {CLEAN_SALES}), (SELECT count(*) AS n FROM {CLEAN_LINES})"""

CLEAN_SCHEMA_INFO = f"""
SELECT column_name, row_number() OVER ()::INT AS position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END AS data_type,
    (SELECT count(*) FROM {CLEAN_LINES}) AS present_count
FROM (DESCRIBE {CLEAN_SALES})"""

PREVIEW_CLEAN_LINES = f"""
SELECT row_number() OVER (ORDER BY row_id)::INT AS position, *
FROM {CLEAN_LINES} ORDER BY row_id LIMIT 3"""

COMPLETE_LINES = f"""
SELECT * FROM raw_order_lines WHERE NOT ({" OR ".join(map(missing, EXPORT_FIELDS))})"""

COMPLETE_LINES_SHAPE = (
    f"SELECT count(*) AS row_count, 18 AS column_count FROM ({COMPLETE_LINES})"
)

DESCRIBE_FACTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean,
        stddev_samp(v) AS std_dev, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
    FROM (SELECT {name}::DOUBLE AS v FROM fact_sales)"""
    for name in ("sales_id", "time_id", "sales")
)

_FACT_NULL_CHECKS = {name: f"{name} IS NULL" for name in FACT_SALES.names}
_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, {position} AS place, count(*) FILTER ({predicate}) AS n FROM fact_sales"
    for position, (name, predicate) in enumerate(_FACT_NULL_CHECKS.items())
)
FACT_NULL_COUNTS = f"""
SELECT column_name, n AS missing_count,
    row_number() OVER (ORDER BY n DESC, place)::INT AS missing_rank
FROM ({_NULL_COUNTS})"""

_NULL_COLUMN_NAMES = ", ".join(
    f"if({predicate}, '{name}', NULL)" for name, predicate in _FACT_NULL_CHECKS.items()
)
FACTS_WITH_NULLS = f"""
SELECT * REPLACE (sales::DOUBLE AS sales), concat_ws(',', {_NULL_COLUMN_NAMES}) AS missing_columns
FROM fact_sales WHERE missing_columns <> ''"""

PARSED_DATES = f"""
SELECT row_id, {parse_day_first_date("order_date")} AS order_date, {parse_day_first_date("ship_date")} AS ship_date
FROM raw_order_lines"""

LINES_WITH_VALID_DATES = f"""
SELECT * FROM ({PARSED_DATES}) WHERE order_date IS NOT NULL AND ship_date IS NOT NULL"""

PARSED_POSTAL_CODES = f"""
SELECT row_id, postal_code AS postal_text,
    if({VALID_POSTAL_CODE}, try_cast(postal_code AS BIGINT), NULL) AS postal_code
FROM raw_order_lines"""

MONTH_PERIODS = f"SELECT row_id, order_month_year, ship_month_year FROM ({CLEAN_SALES})"

LINE_DATE_PARTS = f"""
SELECT row_id, order_day, order_month, order_year, ship_day, ship_month, ship_year
FROM ({CLEAN_SALES})"""
