"""DuckDB reference SQL for the individual forecasting steps."""

from tillstar.queries.common_sql import DAILY_TOTALS, thirty_day_trend
from tillstar.queries.forecasts_sql import (
    CALENDAR_FEATURE_COLUMNS,
    MONTHLY_SALES,
    FORECAST_MONTHS,
    TRAIN_FILTER,
    build_feature_table_sql,
    build_least_squares_sql,
    build_unpivot_sql,
)

MONTHLY_SERIES = f"SELECT * FROM {MONTHLY_SALES}"
MONTHS_TO_FORECAST = f"SELECT last_day(first_day) AS date FROM {FORECAST_MONTHS}"

ALIGNED_LINEAR_FORECAST = f"""
SELECT date, sales AS actual_sales, fit AS predicted_sales
FROM ({build_least_squares_sql(build_feature_table_sql("first_day"), TRAIN_FILTER)})"""

ALIGNED_SERIES_LONG = build_unpivot_sql(ALIGNED_LINEAR_FORECAST)

DAILY_SERIES = (
    f"SELECT order_date, sales::DOUBLE AS sales FROM {DAILY_TOTALS} ORDER BY order_date"
)

NUMBERED_DAYS = f"""
SELECT *, (order_date - DATE '0001-01-01' + 1)::INT AS day_number FROM ({DAILY_SERIES})"""

DAYS_TO_FORECAST = f"SELECT date FROM {thirty_day_trend(DAILY_TOTALS)}"

DAILY_FEATURES = f"""
SELECT order_date, sales, {CALENDAR_FEATURE_COLUMNS} FROM (SELECT *, order_date AS date FROM ({DAILY_SERIES}))"""

DAILY_TRAIN_TEST_SPLIT = f"""
SELECT *, row_number() OVER (ORDER BY md5('42:' || order_date)) <= (count(*) OVER () + 4) // 5
    AS held_out
FROM ({DAILY_SERIES})"""

DAILY_LINEAR_FIT = f"""
SELECT order_date, sales, fit AS predicted_sales FROM ({build_least_squares_sql(DAILY_FEATURES, "true")})"""

DAILY_MINING_SIZES = f"""
SELECT 'segments' AS output_name, count(DISTINCT customer_id) AS row_count
FROM fact_sales JOIN dim_customer USING (customer_id)
UNION ALL SELECT 'daily_history', count(*) FROM {DAILY_TOTALS}
UNION ALL SELECT 'daily_forecast', count(*) FROM {thirty_day_trend(DAILY_TOTALS)}"""
