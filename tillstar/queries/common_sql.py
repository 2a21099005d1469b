"""Subqueries and expressions shared by the DuckDB reference queries."""

from tillstar.functions.missing import MISSING_MARKERS
from tillstar.schemas import EXPORT_FIELDS

FIELDS = ", ".join(EXPORT_FIELDS)
_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))


def missing(column: str) -> str:
    return f"coalesce({column} IN ({_MISSING_MARKERS_SQL}), true)"


def null_if_missing(column: str) -> str:
    return f"CASE WHEN NOT {missing(column)} THEN {column} END"


def parse_day_first_date(column: str) -> str:
    return f"""CASE WHEN {column} SIMILAR TO '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}'
        AND {column} NOT LIKE '%/0000' THEN try_strptime({column}, '%d/%m/%Y')::DATE END"""


def parse_iso_date(column: str) -> str:
    return f"""CASE WHEN {column} SIMILAR TO '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'
        AND {column} NOT LIKE '0000%' THEN try_cast({column} AS DATE) END"""


def is_clean() -> str:
    return f"""NOT ({" OR ".join(map(missing, EXPORT_FIELDS))})
        AND {parse_day_first_date("order_date")} IS NOT NULL AND {parse_day_first_date("ship_date")} IS NOT NULL
        AND {VALID_POSTAL_CODE} AND {VALID_SALES}"""


def cleaned(source: str, sales_type: str = "DOUBLE") -> str:
    return f"""(
        SELECT * REPLACE (
            {parse_day_first_date("order_date")} AS order_date, {parse_day_first_date("ship_date")} AS ship_date,
            try_cast(split_part(postal_code, '.', 1) AS BIGINT) AS postal_code,
            try_cast(sales AS {sales_type}) AS sales)
        FROM {source} WHERE {is_clean()})"""


def first_rows(source: str, key: str, order_by: str = "batch_id, line_id") -> str:
    return f"""(
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"""


def format_currency(amount: str) -> str:
    """Return SQL that formats a scale-4 decimal as dollars, rounding half-even to the cent."""
    unscaled = f"(abs({amount}) * 10000)::HUGEINT"
    cents = f"(({unscaled} + 49 + {unscaled} // 100 % 2) // 100)::BIGINT"
    return f"""format('${{}}{{:,}}.{{:02d}}',
        if({amount} < 0, '-', ''), {cents} // 100, {cents} % 100)"""


def thirty_day_trend(daily_totals: str) -> str:
    return f"""(
        SELECT last + i::INT AS date, level + slope * (last - DATE '1970-01-01' + i - middle)
            AS predicted_sales, observed_days
        FROM (
            SELECT max(order_date) AS last, count(*) AS observed_days, avg(x) AS middle,
                avg(y) AS level, if(count(*) > 1, regr_slope(y, x), 0) AS slope
            FROM (SELECT *, order_date - DATE '1970-01-01' AS x, sales::DOUBLE AS y FROM {daily_totals})
        ), range(30) steps(i)
        WHERE observed_days > 0)"""


VALID_POSTAL_CODE = "postal_code SIMILAR TO '[0-9]{1,18}([.]0+)?'"
VALID_SALES = "sales SIMILAR TO '-?[0-9]{1,13}([.][0-9]+)?'"
MASKED_FIELDS = ", ".join(
    f"{null_if_missing(name)} AS {name}" for name in EXPORT_FIELDS
)
CLEAN_LINES = cleaned("raw_order_lines")
MONEY = "DECIMAL(18, 4)"

TOTAL = "coalesce(sum(sales), 0)"
DISTINCT_COUNTS = """count(DISTINCT order_id) AS total_orders,
    count(DISTINCT product_id) AS unique_products,
    count(DISTINCT customer_id) AS unique_customers"""

_CSV_CELL_PATTERN = '("(?:[^"]|"")*"|[^",][^,]*|),'
_UNQUOTED_CELL = """if(c[1] = '"', replace(c[2:-2], '""', '"'), c)"""
_CELL_COLUMNS = ", ".join(
    f"if(malformed, NULL, {null_if_missing(f'cells[{position}]')}) AS {name}"
    for position, name in enumerate(EXPORT_FIELDS, 1)
)
RECORDS = f"""(
    SELECT file_name, line_no, malformed, {_CELL_COLUMNS}
    FROM (
        SELECT *, NOT regexp_full_match(line_text || ',', '(?:{_CSV_CELL_PATTERN}){{1,17}}') AS malformed,
            [{_UNQUOTED_CELL} FOR c IN regexp_extract_all(line_text || ',', '{_CSV_CELL_PATTERN}', 1)] AS cells
        FROM export_csv_lines WHERE line_no > 1 AND trim(line_text, ' ') <> ''))"""

FEED = f"""(
    SELECT *, product_id IS NOT NULL AND customer_id IS NOT NULL
        AND order_date IS NOT NULL AND ship_date IS NOT NULL AS loadable
    FROM (
        SELECT DISTINCT * REPLACE (
            {parse_iso_date("order_date")} AS order_date, {parse_iso_date("ship_date")} AS ship_date,
            postal_code::VARCHAR AS postal_code)
        FROM staged_order_lines))"""

WIDE_COLUMNS = """sales_id, order_id, product_id, customer_id, time_id, ship_mode, sales,
    product_name, category, sub_category, customer_name, segment,
    order_date, ship_date, year, month, day, region, state, city"""
DATED_FACTS = "fact_sales JOIN dim_time USING (time_id)"
MINING_VIEW = f"{DATED_FACTS} JOIN dim_customer USING (customer_id)"
WIDE_VIEW = (
    f"(SELECT {WIDE_COLUMNS} FROM {MINING_VIEW} JOIN dim_product USING (product_id))"
)
DAILY_TOTALS = f"""(
    SELECT order_date, {TOTAL} AS sales FROM {DATED_FACTS} WHERE order_date IS NOT NULL GROUP BY ALL)"""
