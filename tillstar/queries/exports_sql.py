"""DuckDB reference queries for profiling and cleaning raw exports."""

from tillstar.queries.common_sql import (
    CLEAN_LINES,
    FIELDS,
    MASKED_FIELDS,
    MONEY,
    RECORDS,
    VALID_POSTAL_CODE,
    VALID_SALES,
    cleaned,
    parse_day_first_date,
    missing,
)
from tillstar.schemas import EXPORT_FIELDS

_COLUMNS = ("row_id", *EXPORT_FIELDS)
_TYPED_COLUMNS = ("row_id", "order_date", "ship_date", "postal_code", "sales")

_COLUMN_MISSING_COUNTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {position} AS position, count(*) AS row_count,
        count(*) FILTER ({missing(f"{name}::VARCHAR")}) AS missing_count FROM raw_order_lines"""
    for position, name in enumerate(_COLUMNS, 1)
)
PROFILE_SALES_EXPORT = f"""
SELECT column_name, position, if(position = 1, 'bigint', 'string') AS data_type, row_count,
    18 AS column_count, missing_count, row_count - missing_count AS present_count,
    row_number() OVER (ORDER BY missing_count DESC, position)::INT AS missing_rank
FROM ({_COLUMN_MISSING_COUNTS})"""

PREVIEW_FIRST_LINES = f"""
SELECT row_number() OVER (ORDER BY row_id)::INT AS position, row_id, {MASKED_FIELDS}
FROM raw_order_lines ORDER BY row_id LIMIT 5"""

DESCRIBE_NUMERIC_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count(v) AS value_count, avg(v) AS mean,
        stddev_samp(v) AS std_dev, min(v) AS minimum, quantile_cont(v, 0.25) AS q1,
        quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS maximum
    FROM (
        SELECT try_cast({name} AS DOUBLE) AS v FROM raw_order_lines
        WHERE {name}::VARCHAR SIMILAR TO '-?[0-9]{{1,18}}([.][0-9]+)?')"""
    for name in ("row_id", "postal_code", "sales")
)

_MISSING_COLUMN_NAMES = ", ".join(
    f"if({missing(name)}, '{name}', NULL)" for name in EXPORT_FIELDS
)
LINES_WITH_MISSING_VALUES = f"""
SELECT row_id, {MASKED_FIELDS}, concat_ws(',', {_MISSING_COLUMN_NAMES}) AS missing_columns
FROM raw_order_lines WHERE missing_columns <> ''"""

CLEAN_SALES_EXPORT = f"""
SELECT *,
    strftime(order_date, '%Y-%m') AS order_month_year,
    strftime(ship_date, '%Y-%m') AS ship_month_year,
    day(order_date)::INT AS order_day, month(order_date)::INT AS order_month,
    year(order_date)::INT AS order_year, day(ship_date)::INT AS ship_day,
    month(ship_date)::INT AS ship_month, year(ship_date)::INT AS ship_year
FROM {CLEAN_LINES}"""

_CHECKS = [
    *(("missing_value", name, missing(name)) for name in EXPORT_FIELDS),
    ("bad_date", "order_date", f"{parse_day_first_date('order_date')} IS NULL"),
    ("bad_date", "ship_date", f"{parse_day_first_date('ship_date')} IS NULL"),
    ("bad_postal_code", "postal_code", f"NOT {VALID_POSTAL_CODE}"),
    ("bad_sales", "sales", f"NOT {VALID_SALES}"),
]
_VALIDATION_ERRORS = " UNION ALL ".join(
    f"""SELECT row_id, '{reason}' AS reason, '{name}' AS column_name, {name} AS raw_value,
        {priority} AS priority FROM raw_order_lines WHERE {predicate}"""
    for priority, (reason, name, predicate) in enumerate(_CHECKS)
)
QUARANTINE_REJECTED_LINES = f"""
SELECT * EXCLUDE (priority) FROM ({_VALIDATION_ERRORS})
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY priority) = 1"""

VERIFY_CLEANED_EXPORT = f"WITH clean AS {CLEAN_LINES} " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count({name}) AS non_null_count,
        {"NULL" if name in _TYPED_COLUMNS else f"coalesce(sum(length({name})), 0)"}::BIGINT
            AS total_characters,
        0::BIGINT AS changed_count
    FROM clean""" for name in _COLUMNS)

FIRST_ADDRESS_SHIFT = f"""
WITH lines AS (
    SELECT state, sales, first(state) OVER (PARTITION BY customer_id ORDER BY row_id) AS home
    FROM {CLEAN_LINES}),
written AS (
    SELECT state, sum(sales) AS written_sales, count(*) FILTER (home <> state) AS lines_lost
    FROM lines GROUP BY state),
credited AS (
    SELECT home, sum(sales) AS sales, count(*) FILTER (home <> state) AS gained
    FROM lines GROUP BY home)
SELECT state, written_sales, coalesce(sales, 0) AS credited_sales, lines_lost,
    coalesce(gained, 0) AS lines_gained
FROM written LEFT JOIN credited ON state = home"""

READ_EXPORT_FILES = f"SELECT * FROM {RECORDS}"

INFER_COLUMN_TYPES = f"""
WITH cells AS (
    SELECT file_name, column_name, CASE
        WHEN cell IS NULL THEN 'missing' WHEN cell SIMILAR TO '-?[0-9]{{1,18}}' THEN 'integer'
        WHEN cell SIMILAR TO '-?[0-9]+([.][0-9]+)?' THEN 'decimal' ELSE 'text' END AS kind
    FROM (SELECT * FROM {RECORDS} WHERE NOT malformed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({FIELDS})))
SELECT file_name, column_name,
    count(*) FILTER (kind = 'missing') AS missing_count,
    count(*) FILTER (kind = 'integer') AS integer_count,
    count(*) FILTER (kind = 'decimal') AS decimal_count,
    count(*) FILTER (kind = 'text') AS text_count,
    CASE WHEN text_count > 0 THEN 'string' WHEN integer_count < count(*) THEN 'double'
        ELSE 'bigint' END AS inferred_type
FROM cells GROUP BY file_name, column_name"""

EXPORT_FILES_TO_MONTHLY_REPORT = f"""
SELECT month_start, region, category, count(*) AS line_count,
    count(DISTINCT order_id) AS order_count, sum(sales)::DOUBLE AS sales
FROM (
    SELECT date_trunc('month', order_date)::DATE AS month_start, order_id, sales,
        first(region) OVER (PARTITION BY customer_id ORDER BY file_name, line_no) AS region,
        first(category) OVER (PARTITION BY product_id ORDER BY file_name, line_no) AS category
    FROM {cleaned(RECORDS, MONEY)})
GROUP BY ALL"""

_ROW_NULL_COUNT = " + ".join(f"({name} IS NULL)::INT" for name in EXPORT_FIELDS)
_FILE_SECTIONS = [
    *(
        f"SELECT 'missing', '{name}', count(*) - count({name}) FROM sound"
        for name in EXPORT_FIELDS
    ),
    *(
        f"""SELECT '{name}',
            unnest(['count', 'mean', 'std_dev', 'minimum', 'q1', 'median', 'q3', 'maximum']),
            unnest([count(v), avg(v), stddev_samp(v), min(v), quantile_cont(v, 0.25),
                quantile_cont(v, 0.5), quantile_cont(v, 0.75), max(v)])
        FROM (
            SELECT try_cast({name} AS DOUBLE) AS v FROM sound
            WHERE {name} SIMILAR TO '-?[0-9]{{1,18}}([.][0-9]+)?')"""
        for name in ("postal_code", "sales")
    ),
]
PROFILE_EXPORT_FILES = f"""
WITH records AS {RECORDS},
sound AS (
    SELECT *, file_name || ':' || line_no AS item, {_ROW_NULL_COUNT} AS gaps FROM records WHERE NOT malformed)
SELECT 'shape' AS section, unnest(['rows', 'columns', 'malformed']) AS item,
    unnest([count(*) FILTER (NOT malformed), 17, count(*) FILTER (malformed)])::DOUBLE AS value
FROM records
UNION ALL (SELECT 'first', item, gaps FROM sound ORDER BY file_name, line_no LIMIT 5)
UNION ALL SELECT 'incomplete', item, gaps FROM sound WHERE gaps > 0
UNION ALL {" UNION ALL ".join(_FILE_SECTIONS)}"""
