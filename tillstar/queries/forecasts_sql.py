"""DuckDB reference SQL for the forecasts. Random forests have no exact SQL equivalent."""

from tillstar.queries.common_sql import (
    DAILY_TOTALS,
    DATED_FACTS,
    MINING_VIEW,
    TOTAL,
    thirty_day_trend,
)

_FEATURES = ("month", "year", "day_of_year", "quarter")
CALENDAR_FEATURE_COLUMNS = """month(date)::INT AS month, year(date)::INT AS year,
    dayofyear(date)::INT AS day_of_year, quarter(date)::INT AS quarter"""


def build_least_squares_sql(
    source_sql: str, train_filter: str, partition_by: str = "1"
) -> str:
    """Build SQL that adds least-squares predictions as a ``fit`` column.

    Applies Gram-Schmidt orthogonalization to the calendar features over the training rows.
    Valid only when the solution is unique, which requires about two years of monthly data.
    """

    def train_mean(expr: str) -> str:
        return f"avg({expr}) FILTER ({train_filter}) OVER (PARTITION BY {partition_by})"

    centered_cols = ", ".join(
        f"{feature} - {train_mean(feature)} AS _{feature}" for feature in _FEATURES
    )
    query = (
        f"SELECT *, {centered_cols}, {train_mean('sales')} AS fit FROM ({source_sql})"
    )
    for index, feature in enumerate(_FEATURES):
        scaled_feature = (
            f"_{feature} / nullif({train_mean(f'_{feature} * _{feature}')}, 0)"
        )
        replacements = [
            f"fit + coalesce({scaled_feature} * {train_mean(f'_{feature} * (sales - fit)')}, 0) AS fit"
        ]
        replacements += [
            f"_{other} - coalesce({scaled_feature} * {train_mean(f'_{feature} * _{other}')}, 0) AS _{other}"
            for other in _FEATURES[index + 1 :]
        ]
        query = f"SELECT * REPLACE ({', '.join(replacements)}) FROM ({query})"
    return query


MONTHLY_SALES = f"""(
    SELECT make_date(year, month, 1) AS date, {TOTAL}::DOUBLE AS sales FROM {MINING_VIEW}
    WHERE year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 GROUP BY year, month)"""

FORECAST_MONTHS = f"""(
    SELECT (latest + to_months(i::INT))::DATE AS first_day
    FROM (SELECT max(date) AS latest FROM {MONTHLY_SALES}), range(1, 13) steps(i)
    WHERE latest IS NOT NULL)"""


def build_feature_table_sql(future_date_expr: str) -> str:
    return f"""
    SELECT date, {CALENDAR_FEATURE_COLUMNS}, sales, subset
    FROM (
        SELECT date, sales, if(
            row_number() OVER (ORDER BY md5('42:' || date)) <= (count(*) OVER () + 4) // 5,
            'test', 'train') AS subset
        FROM {MONTHLY_SALES}
        UNION ALL SELECT {future_date_expr}, NULL, 'future' FROM {FORECAST_MONTHS})"""


MONTHLY_SALES_FEATURES = build_feature_table_sql("last_day(first_day)")
TRAIN_FILTER = "subset = 'train'"

FORECAST_MONTHLY_LINEAR = f"""
SELECT date, sales AS actual_sales, nullif(subset, 'future') = 'test' AS held_out,
    fit AS predicted_sales
FROM ({build_least_squares_sql(MONTHLY_SALES_FEATURES, TRAIN_FILTER)})"""

# Recover each coefficient as the change in prediction when only that feature increases by 1.
_COEFFICIENT_PROBE_ROWS = """
SELECT * FROM (
    VALUES ('origin', 6, 2022, 152, 2), ('month', 7, 2022, 152, 2), ('year', 6, 2023, 152, 2),
        ('day_of_year', 6, 2022, 153, 2), ('quarter', 6, 2022, 152, 3)
) probes(feature, month, year, day_of_year, quarter)"""
LINEAR_COEFFICIENTS = f"""
SELECT *, row_number() OVER (ORDER BY coefficient DESC, feature)::INT AS coefficient_rank
FROM (
    SELECT feature, fit - max(fit) FILTER (feature = 'origin') OVER () AS coefficient
    FROM ({build_least_squares_sql(f"{MONTHLY_SALES_FEATURES} UNION ALL BY NAME {_COEFFICIENT_PROBE_ROWS}", TRAIN_FILTER)}))
WHERE feature <> 'origin'"""


def build_unpivot_sql(forecast_sql: str) -> str:
    return f"""
    SELECT date, unnest(['Actual Sales', 'Predicted Sales']) AS series,
        unnest([actual_sales, predicted_sales]) AS sales
    FROM ({forecast_sql})"""


FORECAST_SERIES_LONG = build_unpivot_sql(FORECAST_MONTHLY_LINEAR)

_STATE_MONTHLY_FEATURES = f"""
WITH months AS (
    SELECT * FROM (
        SELECT state, date_trunc('month', order_date)::DATE AS date, {TOTAL}::DOUBLE AS sales
        FROM {MINING_VIEW} WHERE state IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
    QUALIFY count(*) OVER (PARTITION BY state) >= 24)
SELECT *, {CALENDAR_FEATURE_COLUMNS} FROM (
    SELECT * FROM months
    UNION ALL
    SELECT state, (latest + to_months(i::INT))::DATE, NULL
    FROM (SELECT state, max(date) AS latest FROM months GROUP BY state), range(1, 13) steps(i))"""
FORECAST_LINEAR_PER_STATE = f"""
SELECT state, date, sales AS actual_sales, fit AS predicted_sales
FROM ({build_least_squares_sql(_STATE_MONTHLY_FEATURES, "sales IS NOT NULL", "state")})"""

FORECAST_DAILY_TREND = f"""
SELECT kind, date, (date - DATE '0001-01-01' + 1)::INT AS day_number, total_sales, predicted_sales
FROM (
    SELECT 'history' AS kind, order_date AS date, sales::DOUBLE AS total_sales FROM {DAILY_TOTALS}
    UNION ALL BY NAME SELECT 'forecast' AS kind, * FROM {thirty_day_trend(DAILY_TOTALS)})"""

BACKTEST_DAILY_TREND = f"""
WITH days AS (
    SELECT order_date, order_date - DATE '1970-01-01' AS x, sales::DOUBLE AS y FROM {DAILY_TOTALS}),
cutoffs AS (
    SELECT unnest(generate_series(
        date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH))::DATE AS cutoff
    FROM days),
fits AS (
    SELECT cutoff, count(*) AS train_days, regr_slope(y, x) AS b, regr_intercept(y, x) AS a
    FROM cutoffs JOIN days ON order_date < cutoff GROUP BY cutoff HAVING count(*) > 1)
SELECT cutoff, train_days, count(*) AS test_days, sum(y) AS actual_sales,
    sum(a + b * x) AS predicted_sales, avg(abs(y - a - b * x)) AS mean_absolute_error
FROM fits JOIN days ON order_date >= cutoff AND order_date < cutoff + 30 GROUP BY ALL"""

PRODUCT_DAILY_TRENDS = f"""
WITH days AS (
    SELECT product_id, order_date - DATE '1970-01-01' AS x, {TOTAL}::DOUBLE AS y FROM {DATED_FACTS}
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT product_id, count(*) AS observed_days, if(count(*) > 1, regr_slope(y, x), 0) AS slope,
    avg(y) + slope * (max(max(x)) OVER () - avg(x)) AS predicted_first,
    predicted_first + 29 * slope AS predicted_last
FROM days GROUP BY product_id"""

RUN_MONTHLY_MINING = f"""
SELECT output_name, n AS row_count, n AS estimate_count, total_sales
FROM (
    SELECT 'segments' AS output_name, count(*) AS n, sum(spent)::DOUBLE AS total_sales
    FROM (SELECT {TOTAL} AS spent, count(segment) AS lines FROM {MINING_VIEW} GROUP BY customer_id)
    HAVING count(DISTINCT (spent, lines)) >= 3
    UNION ALL
    SELECT unnest(['forest_forecast', 'linear_forecast']), count(*) + 12, sum(sales)
    FROM {MONTHLY_SALES} HAVING count(*) >= 2
    UNION ALL
    SELECT unnest(['forest_importances', 'linear_coefficients']), 4, NULL
    FROM {MONTHLY_SALES} HAVING count(*) >= 2)"""
