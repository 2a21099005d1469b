"""DuckDB reference SQL for the individual load steps."""

from tillstar.queries.common_sql import MONEY, cleaned, first_rows

_CLEAN_LINES = cleaned("raw_order_lines", MONEY)
_SALES_AS_DOUBLE = "sales::DOUBLE AS sales"

EXPORT_AS_FEED = f"""
SELECT 1::BIGINT AS batch_id, row_id AS line_id, order_id, product_id, customer_id, order_date,
    ship_date, ship_mode, {_SALES_AS_DOUBLE}
FROM {_CLEAN_LINES}"""

EXPORT_PRODUCTS = f"""
SELECT product_id, product_name, category, sub_category
FROM {first_rows(_CLEAN_LINES, "product_id", "row_id")}"""

EXPORT_CUSTOMERS = f"""
SELECT customer_id, customer_name, segment, country, city, state,
    postal_code::VARCHAR AS postal_code, region
FROM {first_rows(_CLEAN_LINES, "customer_id", "row_id")}"""

EXPORT_DATE_PAIRS = f"""
SELECT row_number() OVER (ORDER BY min(row_id)) AS time_id, order_date, ship_date,
    year(order_date)::INT AS year, month(order_date)::INT AS month, day(order_date)::INT AS day
FROM {_CLEAN_LINES} GROUP BY order_date, ship_date"""

_LINES_WITH_TIME_KEYS = (
    f"{_CLEAN_LINES} JOIN ({EXPORT_DATE_PAIRS}) USING (order_date, ship_date)"
)

EXPORT_TIME_KEYS = (
    f"SELECT row_id, order_date, ship_date, time_id FROM {_LINES_WITH_TIME_KEYS}"
)

EXPORT_FACTS = f"""
SELECT row_number() OVER (ORDER BY row_id) AS sales_id, order_id, product_id, customer_id, time_id,
    ship_mode, {_SALES_AS_DOUBLE}
FROM {_LINES_WITH_TIME_KEYS}"""

LOAD_EXPORT = f"""
WITH clean AS {_CLEAN_LINES}
SELECT table_name, n AS row_count, n AS distinct_keys, total_sales
FROM (
    SELECT 'fact_sales' AS table_name, count(*) AS n,
        coalesce(sum(sales), 0)::DOUBLE AS total_sales FROM clean
    UNION ALL SELECT 'dim_product', count(DISTINCT product_id), NULL FROM clean
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id), NULL FROM clean
    UNION ALL SELECT 'dim_time', count(DISTINCT (order_date, ship_date)), NULL FROM clean)"""

FEED_PRODUCT_VARIANTS = """
SELECT DISTINCT product_id, product_name, category, sub_category FROM staged_order_lines"""

FEED_FIRST_LINE_PER_ORDER = f"""
SELECT order_id, batch_id, line_id, customer_id, order_date
FROM {first_rows("staged_order_lines", "order_id")}"""

FEED_SEQUENCE_NUMBERS = """
SELECT DISTINCT line_id, batch_id, dense_rank() OVER (ORDER BY batch_id, line_id) AS position
FROM staged_order_lines"""

PRODUCTS_AFTER_FEED = f"""
SELECT * FROM dim_product
UNION ALL
SELECT product_id, product_name, category, sub_category
FROM {first_rows("staged_order_lines", "product_id")}
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product)"""

PENDING_KEY_VIOLATIONS = """
SELECT if(sales_id IS NULL, 'null_key', 'duplicate_key') AS violation, sales_id,
    count(*) AS pending_rows
FROM pending_facts GROUP BY sales_id HAVING sales_id IS NULL OR count(*) > 1"""

UNCHECKED_APPEND = """
SELECT * REPLACE (sales::DOUBLE AS sales)
FROM (SELECT * FROM fact_sales UNION ALL SELECT * FROM pending_facts)"""
