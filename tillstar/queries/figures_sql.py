"""DuckDB reference SQL for the individual report metrics, charts and filters."""

from tillstar.queries.access_sql import STAR_JOIN
from tillstar.queries.common_sql import (
    DISTINCT_COUNTS,
    TOTAL,
    WIDE_VIEW,
    format_currency,
)
from tillstar.queries.reports_sql import SELECTION_KPIS, filter_options

_COORDINATE_COLUMNS = (
    "coalesce(latitude, 0) AS latitude, coalesce(longitude, 0) AS longitude"
)
_STATE_PREFIX_JOIN = "LEFT JOIN state_points ON code = upper(left(state, 2))"


def _build_sales_by_sql(*keys: str) -> str:
    return f"""
    SELECT {", ".join(keys)}, {TOTAL}::DOUBLE AS sales FROM {WIDE_VIEW}
    WHERE {" AND ".join(f"{key} IS NOT NULL" for key in keys)} GROUP BY ALL"""


def _build_sales_rank_sql(key: str, rank_type: str) -> str:
    return f"""
    SELECT *, row_number() OVER (ORDER BY sales DESC, {key})::{rank_type} AS sales_rank
    FROM ({_build_sales_by_sql(key)})"""


LINES_OF_REGION = f"{STAR_JOIN} WHERE region = 'East'"
LINES_OF_YEAR = f"{STAR_JOIN} WHERE year(order_date) = 2024"
LINES_OF_SELECTION = f"""
{STAR_JOIN} WHERE region = 'South' AND year(order_date) BETWEEN 2022 AND 2024"""

EMPTY_SELECTIONS = f"SELECT selection_id, is_empty FROM ({SELECTION_KPIS})"

FILTER_OPTIONS_FOR_SELECTION = filter_options(f"({LINES_OF_YEAR})")

ORDER_DATE_BOUNDS = f"""
SELECT coalesce(min(order_date), DATE '2014-01-01') AS earliest_order_date,
    max(order_date) AS latest_order_date
FROM {WIDE_VIEW}"""

TOTAL_SALES = f"SELECT {TOTAL}::DOUBLE AS total_sales FROM {WIDE_VIEW}"
DISTINCT_ID_COUNTS = f"SELECT {DISTINCT_COUNTS} FROM {WIDE_VIEW}"

SALES_BY_CATEGORY = _build_sales_by_sql("category")
SALES_BY_SUB_CATEGORY = _build_sales_by_sql("sub_category")
SALES_BY_REGION = _build_sales_by_sql("region")
SALES_BY_DAY = _build_sales_by_sql("order_date")
SALES_BY_MONTH = _build_sales_by_sql("year", "month")
SALES_BY_CITY_PRODUCT = _build_sales_by_sql("city", "product_name")

REGION_SHARES = (
    f"SELECT *, sales / nullif(sum(sales) OVER (), 0) AS share FROM ({SALES_BY_REGION})"
)

CITY_SALES_FOR_DISPLAY = f"""
SELECT city, {format_currency(TOTAL)} AS display FROM {WIDE_VIEW} WHERE city IS NOT NULL GROUP BY city"""

TOP_PRODUCTS = (
    f"{_build_sales_rank_sql('product_name', 'INT')} QUALIFY sales_rank <= 10"
)
TOP_CITIES = f"{_build_sales_rank_sql('city', 'INT')} QUALIFY sales_rank <= 10"
STATES_RANKED = _build_sales_rank_sql("state", "BIGINT")

TOP_PRODUCT_PER_CITY = f"""
SELECT * FROM ({SALES_BY_CITY_PRODUCT})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY sales DESC, product_name) = 1"""

SALES_BY_LOCATION = f"SELECT state, sales, {_COORDINATE_COLUMNS} FROM ({_build_sales_by_sql('state')}) {_STATE_PREFIX_JOIN}"

CUSTOMER_STATE_PREFIXES = """
SELECT customer_id, state, upper(left(state, 2)) AS prefix FROM dim_customer"""

CUSTOMER_COORDINATES = f"SELECT customer_id, state, {_COORDINATE_COLUMNS} FROM dim_customer {_STATE_PREFIX_JOIN}"

GEOCODE_AUDIT = f"""
SELECT s.*, {_COORDINATE_COLUMNS},
    CASE WHEN name_code IS NULL THEN 'unknown_state' WHEN prefix_code IS NULL THEN 'unplaced'
        WHEN prefix_code <> name_code THEN 'misplaced' ELSE 'correct' END AS verdict
FROM (
    SELECT *,
        (SELECT code FROM state_points WHERE code = upper(left(state, 2))) AS prefix_code,
        (SELECT min(code) FROM state_points WHERE state_name = state) AS name_code
    FROM (
        SELECT state, {TOTAL}::DOUBLE AS sales FROM fact_sales JOIN dim_customer USING (customer_id)
        WHERE state IS NOT NULL GROUP BY state)
) s LEFT JOIN state_points ON code = name_code"""
