"""DuckDB reference queries for the views, SQL statements and database copies."""

from tillstar.queries.common_sql import DATED_FACTS, MINING_VIEW, TOTAL, WIDE_VIEW
from tillstar.queries.loads_sql import VALID_FOREIGN_KEYS_FILTER

SQL_OVER_WAREHOUSE = f"""
SELECT segment, category, ship_mode, year, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, sum(sales)::DOUBLE AS total_sales
FROM {WIDE_VIEW} GROUP BY ALL"""

REFUNDS_BY_STATEMENT = """
SELECT sub_category, count(*) AS refund_count, sum(sales)::DOUBLE AS refunded
FROM fact_sales JOIN dim_product USING (product_id) WHERE sales < 0 GROUP BY ALL"""

STAR_JOIN = f"SELECT * REPLACE (sales::DOUBLE AS sales) FROM {WIDE_VIEW}"

MINING_JOIN = f"""
SELECT sales_id, customer_id, segment, sales::DOUBLE AS sales, year, month FROM {MINING_VIEW}"""

FACT_CUSTOMER_JOIN = """
SELECT customer_id, * EXCLUDE (customer_id) REPLACE (sales::DOUBLE AS sales)
FROM fact_sales JOIN dim_customer USING (customer_id)"""

FACT_TIME_JOIN = f"""
SELECT time_id, * EXCLUDE (time_id) REPLACE (sales::DOUBLE AS sales) FROM {DATED_FACTS}"""

PUBLISH_WIDE_VIEW = f"""
SELECT w.*, coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude
FROM ({STAR_JOIN}) w LEFT JOIN state_points ON code = upper(left(state, 2))"""

READ_WAREHOUSE_DATABASE = MINING_JOIN

WRITE_WAREHOUSE_DATABASE = f"""
SELECT 'fact_sales' AS table_name, count(*) AS row_count,
    (SELECT count(*) FROM fact_sales) - count(*) AS skipped_rows, {TOTAL}::DOUBLE AS total_sales
FROM fact_sales WHERE {VALID_FOREIGN_KEYS_FILTER}
UNION ALL SELECT 'dim_product', count(*), 0, NULL FROM dim_product
UNION ALL SELECT 'dim_customer', count(*), 0, NULL FROM dim_customer
UNION ALL SELECT 'dim_time', count(*), 0, NULL FROM dim_time"""
