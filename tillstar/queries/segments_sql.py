"""DuckDB reference SQL for the segmentation inputs. Cluster labels have no exact SQL equivalent."""

from tillstar.queries.common_sql import MINING_VIEW, TOTAL


def _with_z_scores(totals_sql: str) -> str:
    def z_score(column: str) -> str:
        stddev = f"nullif(stddev_pop({column}) OVER (), 0)"
        return f"coalesce(({column} - avg({column}) OVER ()) / {stddev}, 0)"

    return f"""
    SELECT *, {z_score("total_sales")} AS sales_score, {z_score("total_orders")} AS orders_score
    FROM ({totals_sql})"""


CUSTOMER_TOTALS = f"""
SELECT customer_id, {TOTAL}::DOUBLE AS total_sales, count(segment) AS total_orders
FROM {MINING_VIEW} GROUP BY customer_id"""

CUSTOMER_TOTALS_BY_ORDER_ID = f"""
SELECT customer_id, {TOTAL}::DOUBLE AS total_sales, count(order_id) AS total_orders
FROM fact_sales SEMI JOIN dim_customer USING (customer_id) GROUP BY customer_id"""

CUSTOMER_FEATURES = _with_z_scores(CUSTOMER_TOTALS)
CUSTOMER_FEATURES_BY_ORDER_ID = _with_z_scores(CUSTOMER_TOTALS_BY_ORDER_ID)
