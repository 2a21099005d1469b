"""DuckDB reference SQL for the warehouse load, validation and repair queries."""

from tillstar.queries.common_sql import (
    DATED_FACTS,
    FEED,
    TOTAL,
    WIDE_COLUMNS,
    first_rows,
)
from tillstar.schemas import FOREIGN_KEYS, PRIMARY_KEYS, STAR_TABLES


def _build_dimension_merge_sql(table: str, source: str, target: str) -> str:
    key = PRIMARY_KEYS[table]
    columns = ", ".join(STAR_TABLES[table].names)
    return f"""
    SELECT *, NULL AS batch_id FROM {target}
    UNION ALL
    SELECT {columns}, batch_id FROM {first_rows(source, key)}
    WHERE {key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {target})"""


def _build_dim_time_merge_sql(source: str, target: str) -> str:
    return f"""
    SELECT *, NULL AS batch_id FROM {target}
    UNION ALL
    SELECT (SELECT coalesce(max(time_id), 0) FROM {target})
            + row_number() OVER (ORDER BY batch_id, line_id),
        order_date, ship_date, year(order_date)::INT, month(order_date)::INT, day(order_date)::INT,
        batch_id
    FROM {first_rows(source, "order_date, ship_date")}
    ANTI JOIN {target} USING (order_date, ship_date)
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL"""


def _build_post_load_ctes(include_existing: bool) -> str:
    existing = {
        name: f"(SELECT * FROM {name} WHERE {include_existing})" for name in STAR_TABLES
    }
    return f"""
    WITH feed AS {FEED},
    loaded AS (SELECT * FROM feed QUALIFY bool_and(loadable) OVER (PARTITION BY batch_id)),
    products AS ({_build_dimension_merge_sql("dim_product", "loaded", existing["dim_product"])}),
    customers AS ({_build_dimension_merge_sql("dim_customer", "loaded", existing["dim_customer"])}),
    times AS ({_build_dim_time_merge_sql("loaded", existing["dim_time"])}),
    facts AS (
        SELECT (SELECT coalesce(max(sales_id), 0) FROM {existing["fact_sales"]})
                + row_number() OVER (ORDER BY batch_id, line_id) AS sales_id,
            order_id, product_id, customer_id, time_id, ship_mode, sales::DOUBLE AS sales
        FROM loaded
        JOIN (SELECT order_date, ship_date, min(time_id) AS time_id FROM times GROUP BY ALL)
        USING (order_date, ship_date))"""


def _with_is_new(merge_sql: str) -> str:
    return f"SELECT * EXCLUDE (batch_id), batch_id IS NOT NULL AS is_new FROM ({merge_sql})"


_NEW_LINES = f"""
SELECT {WIDE_COLUMNS} FROM facts JOIN products USING (product_id)
JOIN customers USING (customer_id) JOIN times USING (time_id)"""

LOAD_NEW_WAREHOUSE = _build_post_load_ctes(False) + _NEW_LINES
LOAD_STORED_WAREHOUSE = _build_post_load_ctes(True) + _NEW_LINES

ROLL_BACK_BAD_BATCHES = f"""{_build_post_load_ctes(True)}
SELECT batch_id, if(bad_lines = 0, 'loaded', 'rolled_back') AS status, line_count, bad_lines,
    (SELECT count(*) FROM loaded WHERE batch_id = b.batch_id) AS facts_added,
    (SELECT {TOTAL}::DOUBLE FROM loaded WHERE batch_id = b.batch_id) AS sales_added,
    (SELECT count(*) FROM products WHERE batch_id = b.batch_id) AS products_added,
    (SELECT count(*) FROM customers WHERE batch_id = b.batch_id) AS customers_added,
    (SELECT count(*) FROM times WHERE batch_id = b.batch_id) AS date_pairs_added
FROM (
    SELECT batch_id, count(*) AS line_count, count(*) FILTER (NOT loadable) AS bad_lines
    FROM feed GROUP BY ALL) b"""

RESUME_INTERRUPTED_LOAD = f"""{_build_post_load_ctes(False)}
SELECT 'fact_sales' AS table_name, count(*) AS row_count, count(*) AS distinct_keys,
    {TOTAL}::DOUBLE AS total_sales FROM loaded
UNION ALL SELECT 'dim_product', count(*), count(DISTINCT product_id), NULL FROM products
UNION ALL SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL FROM customers
UNION ALL SELECT 'dim_time', count(*), count(DISTINCT time_id), NULL FROM times"""

MERGE_DIM_PRODUCT = _with_is_new(
    _build_dimension_merge_sql("dim_product", FEED, "dim_product")
)
MERGE_DIM_CUSTOMER = _with_is_new(
    _build_dimension_merge_sql("dim_customer", FEED, "dim_customer")
)
MERGE_DIM_TIME = _with_is_new(_build_dim_time_merge_sql(FEED, "dim_time"))

LOOKUP_TIME_KEYS = f"""
SELECT line_id, order_date, ship_date, min(time_id) AS time_id,
    CASE WHEN order_date IS NULL OR ship_date IS NULL THEN 'bad_date'
        WHEN count(time_id) = 0 THEN 'no_pair' ELSE 'found' END AS status
FROM {FEED} LEFT JOIN dim_time USING (order_date, ship_date)
GROUP BY line_id, order_date, ship_date"""

_CONFLICTS = " UNION ALL ".join(
    f"""
    SELECT '{dimension}' AS dimension, {dimension}_id AS member_id, '{column}' AS attribute,
        kept.{column} AS kept_value, count(*) AS differing_lines,
        count(DISTINCT [feed.{column}]) AS other_values
    FROM feed JOIN kept_{dimension} kept USING ({dimension}_id)
    WHERE feed.{column} IS DISTINCT FROM kept.{column} GROUP BY ALL"""
    for dimension in ("product", "customer")
    for column in STAR_TABLES[f"dim_{dimension}"].names[1:]
)
DIMENSION_CONFLICTS = f"""
WITH feed AS {FEED}, kept_product AS ({MERGE_DIM_PRODUCT}), kept_customer AS ({MERGE_DIM_CUSTOMER})
{_CONFLICTS}"""

CHECK_PRIMARY_KEYS = """
SELECT if(sales_id IS NULL, 'null_key', 'duplicate_key') AS violation, sales_id,
    count(*) FILTER (is_stored) AS stored_rows, count(*) FILTER (NOT is_stored) AS pending_rows
FROM (
    SELECT sales_id, true AS is_stored FROM fact_sales
    UNION ALL SELECT sales_id, false FROM pending_facts)
GROUP BY sales_id HAVING sales_id IS NULL OR count(*) > 1"""

CHECK_FOREIGN_KEYS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, {key}::VARCHAR AS key_value,
        count(*) AS fact_rows, {TOTAL}::DOUBLE AS sales
    FROM {table} ANTI JOIN {dimension} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table in ("fact_sales", "pending_facts")
    for key, dimension in FOREIGN_KEYS.items()
)

VALID_FOREIGN_KEYS_FILTER = " AND ".join(
    f"({key} IS NULL OR {key} IN (SELECT {key} FROM {dimension}))"
    for key, dimension in FOREIGN_KEYS.items()
)
APPEND_VALID_FACTS = f"""
SELECT * REPLACE (sales::DOUBLE AS sales), false AS is_new FROM fact_sales
UNION ALL
SELECT *, true FROM (
    SELECT * FROM (SELECT DISTINCT * FROM pending_facts)
    QUALIFY count(*) OVER (PARTITION BY sales_id) = 1)
WHERE sales_id IS NOT NULL AND sales_id NOT IN (SELECT sales_id FROM fact_sales)
    AND {VALID_FOREIGN_KEYS_FILTER}"""

FIND_DUPLICATE_FACTS = f"""
SELECT order_date, count(*) AS fact_count, count(*) FILTER (surplus) AS surplus_facts,
    coalesce(sum(sales) FILTER (surplus), 0)::DOUBLE AS surplus_sales,
    surplus_facts / fact_count AS surplus_share
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id, product_id, customer_id, ship_mode, sales, order_date, ship_date
    ) > 1 AS surplus
    FROM {DATED_FACTS} WHERE order_date IS NOT NULL)
GROUP BY order_date"""

COMPACT_DIM_TIME = """
SELECT sales_id, f.time_id AS old_time_id, coalesce(min(twin.time_id), f.time_id) AS time_id,
    sales::DOUBLE AS sales
FROM fact_sales f LEFT JOIN dim_time own ON own.time_id = f.time_id
LEFT JOIN dim_time twin ON twin.order_date = own.order_date AND twin.ship_date = own.ship_date
GROUP BY sales_id, f.time_id, f.sales"""

REFRESH_DAILY_SUMMARY = f"""
SELECT order_date, product_id, count(*) AS line_count, {TOTAL}::DOUBLE AS sales,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged' END AS outcome
FROM (
    SELECT order_date, product_id, sales, false AS is_new FROM {DATED_FACTS}
    UNION ALL SELECT order_date, product_id, sales, true FROM {FEED})
WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY order_date, product_id"""

UNDO_REPEATED_LOADS = """
SELECT sales_id, first_sales_id,
    is_repeat AND count(*) FILTER (is_repeat) OVER (PARTITION BY stretch) >= 10 AS removed,
    sales::DOUBLE AS sales
FROM (
    SELECT *, sales_id > first_sales_id AS is_repeat,
        count(*) FILTER (sales_id = first_sales_id) OVER (ORDER BY sales_id) AS stretch
    FROM (
        SELECT *, min(sales_id) OVER (
            PARTITION BY order_id, product_id, customer_id, ship_mode, sales, order_date, ship_date
        ) AS first_sales_id
        FROM fact_sales LEFT JOIN dim_time USING (time_id)))"""

_ADDRESS_COLUMNS = "country, city, state, postal_code, region"
CUSTOMER_ADDRESS_HISTORY = f"""
WITH visits AS (
    SELECT *, [{_ADDRESS_COLUMNS}] IS DISTINCT FROM lag([{_ADDRESS_COLUMNS}]) OVER w AS moved,
        row_number() OVER w AS visit
    FROM (
        SELECT * FROM dim_customer UNION ALL BY NAME
        SELECT * FROM {FEED} WHERE customer_id IS NOT NULL AND order_date IS NOT NULL)
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS FIRST, line_id)
), versions AS (
    SELECT customer_id, version, {_ADDRESS_COLUMNS}, first(order_date ORDER BY visit) AS valid_from,
        count(line_id) AS line_count, {TOTAL}::DOUBLE AS sales
    FROM (
        SELECT *, sum(moved::INT) OVER (PARTITION BY customer_id ORDER BY visit)::INT AS version
        FROM visits)
    GROUP BY ALL)
SELECT customer_id, version, {_ADDRESS_COLUMNS}, valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version) AS valid_to, line_count, sales
FROM versions"""
