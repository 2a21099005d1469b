"""DuckDB reference SQL for the report page queries."""

from tillstar.queries.common_sql import (
    DISTINCT_COUNTS,
    TOTAL,
    WIDE_VIEW,
    format_currency,
)

_LINES_CTE = (
    f"WITH lines AS (SELECT * FROM {WIDE_VIEW} WHERE order_date <= DATE '2024-12-31')"
)
_RANK_EXPR = "row_number() OVER (PARTITION BY panel ORDER BY amount DESC, label)::INT"
_SHARE_EXPR = (
    "amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY panel), 0)::DOUBLE"
)


def _build_panels_sql(**label_columns: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{panel}' AS panel, {column}::VARCHAR AS label, {TOTAL} AS amount
            FROM lines WHERE {column} IS NOT NULL GROUP BY {column}"""
        for panel, column in label_columns.items()
    )


def filter_options(lines_sql: str) -> str:
    return f"""
    WITH lines AS {lines_sql}
    SELECT * FROM (
        SELECT unnest(['region', 'state', 'city']) AS field, 'All' AS choice
        UNION SELECT 'region', region FROM lines
        UNION SELECT 'state', state FROM lines
        UNION SELECT 'city', city FROM lines
        UNION SELECT 'earliest_order_date', coalesce(min(order_date)::VARCHAR, '2014-01-01')
            FROM lines
        UNION SELECT 'latest_order_date', max(order_date)::VARCHAR FROM lines)
    WHERE choice IS NOT NULL"""


REPORT_HOME = f"""{_LINES_CTE}
SELECT panel, label, amount::DOUBLE AS value, if(panel = 'region', {_SHARE_EXPR}, NULL) AS share,
    if(panel = 'top_product', {_RANK_EXPR}, NULL) AS sales_rank,
    if(panel = 'kpi' AND label = 'total_sales', {format_currency("amount")}, NULL) AS display
FROM (
    {_build_panels_sql(category="category", region="region", top_product="product_name")}
    UNION ALL SELECT 'kpi', 'total_sales', {TOTAL} FROM lines
    UNION ALL SELECT 'kpi', 'total_orders', count(DISTINCT order_id) FROM lines
    UNION ALL SELECT 'kpi', 'unique_products', count(DISTINCT product_id) FROM lines
    UNION ALL SELECT 'kpi', 'unique_customers', count(DISTINCT customer_id) FROM lines)
QUALIFY coalesce(sales_rank, 0) <= 10"""

REPORT_DATA_OVERVIEW = f"""
SELECT * REPLACE (sales::DOUBLE AS sales) FROM {WIDE_VIEW}
WHERE region = 'West' AND order_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31'"""

REPORT_SALES_TRENDS = f"""{_LINES_CTE}
SELECT panel, label, amount::DOUBLE AS sales, if(panel = 'region', {_SHARE_EXPR}, NULL) AS share,
    if(panel = 'day', row_number() OVER (PARTITION BY panel ORDER BY label), NULL)::INT AS position
FROM ({_build_panels_sql(day="order_date", category="category", region="region")})"""

REPORT_CATEGORY_ANALYSIS = f"""{_LINES_CTE}
SELECT panel, label, amount::DOUBLE AS sales
FROM ({_build_panels_sql(category="category", sub_category="sub_category")})"""

REPORT_PRODUCT_ANALYSIS = f"""{_LINES_CTE}
SELECT panel, label, NULL::VARCHAR AS product_name, amount::DOUBLE AS sales,
    if(panel = 'top_product', {_RANK_EXPR}, NULL) AS sales_rank,
    if(panel = 'category', {_SHARE_EXPR}, NULL) AS share
FROM ({_build_panels_sql(category="category", top_product="product_name")})
QUALIFY coalesce(sales_rank, 0) <= 10
UNION ALL
SELECT 'city_best', city, product_name, {TOTAL}::DOUBLE, NULL, NULL
FROM lines WHERE city IS NOT NULL AND product_name IS NOT NULL GROUP BY city, product_name
QUALIFY row_number() OVER (PARTITION BY city ORDER BY {TOTAL} DESC, product_name) = 1"""

REPORT_LOCATION_ANALYSIS = f"""{_LINES_CTE}
SELECT panel, label, amount::DOUBLE AS sales, {_RANK_EXPR} AS sales_rank,
    if(panel = 'state', coalesce(latitude, 0), NULL) AS latitude,
    if(panel = 'state', coalesce(longitude, 0), NULL) AS longitude
FROM ({_build_panels_sql(state="state", top_city="city")})
LEFT JOIN state_points ON code = upper(left(label, 2))
QUALIFY panel = 'state' OR sales_rank <= 10"""

REPORT_FILTER_OPTIONS = filter_options(WIDE_VIEW)

_MATCHED_LINES_CTE = f"""
WITH matched AS (
    SELECT selection_id, w.* FROM saved_selections s LEFT JOIN {WIDE_VIEW} w
    ON (s.region = 'All' OR s.region = w.region) AND (s.state = 'All' OR s.state = w.state)
        AND (s.city = 'All' OR s.city = w.city)
        AND (start_date IS NULL OR order_date >= start_date)
        AND order_date <= coalesce(end_date, DATE '2024-12-31'))"""

SELECTION_KPIS = f"""{_MATCHED_LINES_CTE}
SELECT selection_id, count(sales_id) = 0 AS is_empty, count(sales_id) AS line_count,
    {TOTAL}::DOUBLE AS total_sales, {DISTINCT_COUNTS}
FROM matched GROUP BY selection_id"""

SELECTION_TOP_SELLERS = f"""{_MATCHED_LINES_CTE}
SELECT selection_id, panel,
    row_number() OVER (PARTITION BY selection_id, panel ORDER BY amount DESC, label)::INT
        AS sales_rank,
    label, amount::DOUBLE AS sales
FROM (
    SELECT selection_id, 'product' AS panel, product_name AS label, {TOTAL} AS amount
    FROM matched GROUP BY ALL
    UNION ALL SELECT selection_id, 'city', city, {TOTAL} FROM matched GROUP BY ALL)
WHERE label IS NOT NULL QUALIFY sales_rank <= 10"""

EXPORT_SELECTED_LINES = f"""{_MATCHED_LINES_CTE}
SELECT * REPLACE (sales::DOUBLE AS sales) FROM matched WHERE sales_id IS NOT NULL"""

KPI_CUBE = f"""{_LINES_CTE}
SELECT * FROM (
    SELECT coalesce(nullif(concat_ws(',', if(grouping(l.region) = 0, 'region', NULL),
            if(grouping(l.state) = 0, 'state', NULL), if(grouping(l.city) = 0, 'city', NULL)
        ), ''), 'none') AS filters,
        if(grouping(l.region) = 0, l.region, 'All') AS region,
        if(grouping(l.state) = 0, l.state, 'All') AS state,
        if(grouping(l.city) = 0, l.city, 'All') AS city,
        {TOTAL}::DOUBLE AS total_sales, {DISTINCT_COUNTS}
    FROM lines l GROUP BY CUBE (l.region, l.state, l.city))
WHERE region IS NOT NULL AND state IS NOT NULL AND city IS NOT NULL"""
