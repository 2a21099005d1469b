"""DuckDB reference SQL for the streaming jobs' results after all input has been processed."""

from tillstar.queries.common_sql import (
    DATED_FACTS,
    DISTINCT_COUNTS,
    FEED,
    RECORDS,
    TOTAL,
    first_rows,
    is_clean,
    thirty_day_trend,
)

STREAM_EXPORT_FILES = f"""
SELECT file_name, count(*) AS record_count, count(*) FILTER (malformed) AS malformed_count,
    count(*) FILTER (NOT malformed AND NOT clean) AS rejected_count,
    count(*) FILTER (clean) AS clean_count,
    coalesce(sum(try_cast(sales AS DOUBLE)) FILTER (clean), 0) AS clean_sales
FROM (SELECT *, {is_clean()} AS clean FROM {RECORDS}) GROUP BY file_name"""

STREAM_FIRST_SEEN_CUSTOMERS = f"""
SELECT customer_id, line_id AS first_line_id, customer_name, segment, country, city, state,
    postal_code, region
FROM {first_rows(FEED, "customer_id")} WHERE customer_id IS NOT NULL"""

STREAM_DAILY_SALES = f"""
SELECT order_date, category, count(*) AS line_count, {TOTAL}::DOUBLE AS sales
FROM {FEED} WHERE order_date IS NOT NULL AND category IS NOT NULL GROUP BY ALL"""

STREAM_REGION_KPIS = f"""
SELECT region, {TOTAL}::DOUBLE AS total_sales, {DISTINCT_COUNTS}
FROM (
    SELECT f.* REPLACE (if(c.customer_id IS NULL, f.region, c.region) AS region)
    FROM {FEED} f LEFT JOIN dim_customer c ON c.customer_id = f.customer_id)
WHERE region IS NOT NULL GROUP BY region"""

STREAM_TOP_PRODUCT_PER_CITY = f"""
SELECT * FROM (
    SELECT city, product_name, {TOTAL}::DOUBLE AS sales FROM {FEED}
    WHERE city IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY sales DESC, product_name) = 1"""

STREAM_CUSTOMER_TOTALS = f"""
SELECT customer_id, {TOTAL}::DOUBLE AS total_sales, count(order_id) AS total_orders,
    count(line_id) AS new_lines
FROM (SELECT * FROM fact_sales UNION ALL BY NAME SELECT * FROM {FEED})
WHERE customer_id IS NOT NULL GROUP BY customer_id"""

STREAM_INTAKE_MONITOR = f"""
SELECT recorded_at::DATE AS recorded_date, hour(recorded_at)::INT AS recorded_hour,
    count(*) AS line_count, count(*) FILTER (NOT loadable) AS bad_lines,
    count(*) FILTER (loadable AND recorded_at::DATE > order_date) AS late_lines,
    max((recorded_at::DATE - order_date)::INT) FILTER (loadable) AS max_lag_days
FROM {FEED} GROUP BY recorded_date, recorded_hour"""

_COMBINED_DAILY_SALES = f"""(
    SELECT order_date, {TOTAL} AS sales
    FROM (SELECT order_date, sales FROM {DATED_FACTS} UNION ALL SELECT order_date, sales FROM {FEED})
    WHERE order_date IS NOT NULL GROUP BY order_date)"""
STREAM_TREND_FORECAST = f"SELECT * FROM {thirty_day_trend(_COMBINED_DAILY_SALES)}"
