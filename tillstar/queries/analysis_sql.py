"""DuckDB reference queries for ``analysis``. Approximate queries have no exact equivalent."""

from tillstar.queries.common_sql import DATED_FACTS, MINING_VIEW, TOTAL, WIDE_VIEW

TOP_PRODUCTS_PER_STATE_YEAR = f"""
SELECT state, year,
    row_number() OVER (PARTITION BY state, year ORDER BY amount DESC, product_name)::INT
        AS sales_rank,
    product_name, amount::DOUBLE AS sales
FROM (
    SELECT state, year(order_date)::INT AS year, product_name, {TOTAL} AS amount FROM {WIDE_VIEW}
    WHERE state IS NOT NULL AND order_date IS NOT NULL AND product_name IS NOT NULL GROUP BY ALL)
QUALIFY sales_rank <= 10"""

CATEGORY_SHARE_BY_REGION = f"""
WITH lines AS (
    SELECT * FROM {WIDE_VIEW}
    WHERE region IS NOT NULL AND category IS NOT NULL AND sub_category IS NOT NULL)
SELECT depth, region, category, sub_category, amount::DOUBLE AS sales,
    amount::DOUBLE / nullif(parent, 0)::DOUBLE AS share
FROM (
    SELECT 3 AS depth, region, category, sub_category, {TOTAL} AS amount,
        sum({TOTAL}) OVER (PARTITION BY region, category) AS parent
    FROM lines GROUP BY region, category, sub_category
    UNION ALL
    SELECT 2, region, category, 'All', {TOTAL}, sum({TOTAL}) OVER (PARTITION BY region)
    FROM lines GROUP BY region, category
    UNION ALL
    SELECT 1, region, 'All', 'All', {TOTAL}, sum({TOTAL}) OVER () FROM lines GROUP BY region)"""

MONTHLY_GROWTH_BY_CATEGORY = f"""
WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS first_day, {TOTAL} AS amount
    FROM {DATED_FACTS} JOIN dim_product USING (product_id)
    WHERE category IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT m.category, m.first_day AS month_start, m.amount::DOUBLE AS sales,
    m.amount::DOUBLE / nullif(a.amount, 0)::DOUBLE AS month_ratio,
    m.amount::DOUBLE / nullif(b.amount, 0)::DOUBLE AS year_ratio,
    sum(m.amount) OVER (PARTITION BY m.category, year(m.first_day) ORDER BY m.first_day)::DOUBLE
        AS year_to_date
FROM months m
LEFT JOIN months a ON a.category = m.category AND a.first_day = m.first_day - INTERVAL 1 MONTH
LEFT JOIN months b ON b.category = m.category AND b.first_day = m.first_day - INTERVAL 12 MONTH"""

DAILY_MOVING_AVERAGE_BY_STATE = f"""
WITH days AS (
    SELECT state, order_date AS date, {TOTAL} AS amount FROM {MINING_VIEW}
    WHERE state IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT state, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM days GROUP BY state)
SELECT state, date, coalesce(amount, 0)::DOUBLE AS sales,
    avg(coalesce(amount, 0)) OVER (w ROWS 29 PRECEDING)::DOUBLE AS moving_average,
    sum(amount) OVER w::DOUBLE AS running_total
FROM calendar LEFT JOIN days USING (state, date) WINDOW w AS (PARTITION BY state ORDER BY date)"""

SHIPPING_DELAY_PROFILE = f"""
SELECT ship_mode, region, line_count, line_count - coalesce(len(delays), 0) AS early_lines,
    list_avg(delays) AS mean_days, delays[(len(delays) + 1) // 2] AS median_days,
    delays[(len(delays) * 95 + 99) // 100] AS p95_days, delays[-1] AS max_days
FROM (
    SELECT ship_mode, region, count(*) AS line_count,
        list_sort(list((ship_date - order_date)::INT) FILTER (ship_date >= order_date)) AS delays
    FROM {MINING_VIEW}
    WHERE ship_mode IS NOT NULL AND region IS NOT NULL AND ship_date - order_date IS NOT NULL
    GROUP BY ship_mode, region)"""

PRODUCT_SALES_CONCENTRATION = f"""
SELECT product_id, amount::DOUBLE AS sales, row_number() OVER w AS sales_rank,
    sum(amount) OVER w::DOUBLE AS cumulative_sales,
    cumulative_sales / nullif(sum(amount) OVER (), 0)::DOUBLE AS cumulative_share
FROM (
    SELECT product_id, {TOTAL} AS amount
    FROM dim_product LEFT JOIN fact_sales USING (product_id) GROUP BY ALL)
WINDOW w AS (ORDER BY amount DESC, product_id)"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS n
    FROM (
        SELECT DISTINCT order_id, product_id FROM fact_sales
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.n AS orders_a, b.n AS orders_b,
    count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n HAVING count(*) > 1"""

LINK_PRODUCT_ALIASES = """
WITH RECURSIVE pairs AS (
    SELECT product_id, product_name FROM dim_product
    UNION SELECT product_id, product_name FROM staged_order_lines WHERE product_id IS NOT NULL),
reach AS (
    SELECT product_id, product_id AS other FROM pairs
    UNION
    SELECT r.product_id, b.product_id FROM reach r
    JOIN pairs a ON a.product_id = r.other JOIN pairs b ON b.product_name = a.product_name)
SELECT r.product_id, min(other) AS group_id, count(DISTINCT other) AS group_size,
    count(DISTINCT product_name) AS name_count
FROM reach r JOIN pairs p ON p.product_id = other GROUP BY r.product_id"""

CUSTOMER_RECENCY_FREQUENCY_VALUE = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS value_score
FROM (
    SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INT AS recency_days,
        count(DISTINCT order_id) AS order_count, {TOTAL}::DOUBLE AS total_sales
    FROM {MINING_VIEW} WHERE order_date IS NOT NULL GROUP BY customer_id)"""

CUSTOMER_COHORT_RETENTION = f"""
WITH lines AS (
    SELECT customer_id, order_date, sales,
        date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM {MINING_VIEW} WHERE order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    {TOTAL}::DOUBLE AS sales
FROM lines JOIN sizes USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size"""
