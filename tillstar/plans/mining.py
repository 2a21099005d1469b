"""Data mining jobs that publish customer segments and sales forecasts as tables."""

import logging
from collections.abc import Callable
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.errors import InputError, ModelFailure, NotEnoughData
from tillstar.frames import create_small_df, union_by_name
from tillstar.functions.numbers import total
from tillstar.operators import customers, daily_trend, monthly_forecast
from tillstar.operators.clustering import ClusterModel, Scaler
from tillstar.operators.joins import mining_sums
from tillstar.operators.segmentation import segment
from tillstar.schemas import LONG, MONEY_TOTAL, TEXT, schema
from tillstar.session import run_concurrently
from tillstar.sources.scratch import materialize, scratch_scope
from tillstar.sources.store import Draft, Snapshot, TableStore
from tillstar.sources.warehouse import open_star
from tillstar.star import Star

log = logging.getLogger(__name__)

# Maps each output table of the monthly job to its (estimate column, actual sales column).
MONTHLY_OUTPUTS = {
    "segments": ("cluster", "total_sales"),
    "forest_forecast": ("predicted_sales", "actual_sales"),
    "linear_forecast": ("predicted_sales", "actual_sales"),
    "forest_importances": ("importance", None),
    "linear_coefficients": ("coefficient", None),
}
_OUTPUT_SUMMARY_SCHEMA = schema(
    output_name=TEXT, row_count=LONG, estimate_count=LONG, total_sales=MONEY_TOTAL
)


def run_monthly_mining(
    spark: SparkSession, warehouse: Star | str, output: str
) -> Snapshot:
    """Publish segments, both monthly forecasts, feature importances and linear coefficients.

    A model that cannot be fitted is recorded with its reason in the ``failed_models`` note, and the
    others are still published. If it has insufficient data, its tables are dropped. On any other
    failure its last successful tables are retained, and :class:`ModelFailure` is raised after the
    others are published. A warehouse with no usable facts raises :class:`NotEnoughData`.
    """
    txn = TableStore(spark, output).begin()
    write_monthly_mining(txn, open_star(spark, warehouse))
    return publish_models(txn)


def publish_models(draft: Draft) -> Snapshot:
    """Publish the :func:`write_monthly_mining` outputs, then raise if a model failed unexpectedly."""
    outputs = draft.publish()
    if broken_models := outputs.notes["broken_models"]:
        reasons = "; ".join(
            f"{name}: {outputs.notes['failed_models'][name]}" for name in broken_models
        )
        raise ModelFailure(
            f"The other outputs were published, but not those of {reasons}"
        )
    return outputs


def write_monthly_mining(draft: Draft, star: Star) -> None:
    """Write the tables of :func:`run_monthly_mining`. The facts are read once for all models."""
    spark = draft.store.spark
    customer_keys = ["customer_id", "segment"]
    month_keys = ["year", "month"]
    grouped = mining_sums(star).groupingSets(
        [customer_keys, month_keys], *customer_keys, *month_keys
    )
    with scratch_scope():
        aggregates = materialize(
            grouped.agg(total().alias("sales"), F.sum("lines").alias("lines"))
        )
        if aggregates.isEmpty():
            raise NotEnoughData(
                "The warehouse has no fact with both a customer and a time row"
            )
        features = monthly_forecast.feature_table(
            monthly_forecast.monthly_sales(aggregates)
        )

        def segments() -> dict[str, DataFrame]:
            totals = customers.to_customer_totals(
                aggregates.dropna(subset="customer_id")
            )
            return {"segments": segment(totals).table}

        def forest() -> dict[str, DataFrame]:
            forecast = monthly_forecast.forest_forecast(features)
            importances = monthly_forecast.importance_table(spark, forecast.model)
            return {
                "forest_forecast": forecast.table,
                "forest_importances": importances,
            }

        def linear() -> dict[str, DataFrame]:
            forecast = monthly_forecast.linear_forecast(features)
            coefficients = monthly_forecast.coefficient_table(spark, forecast.model)
            return {
                "linear_forecast": forecast.table,
                "linear_coefficients": coefficients,
            }

        draft.notes.update(failed_models={}, broken_models=[])
        run_concurrently(
            spark,
            *[partial(_deliver, draft, fit) for fit in (segments, forest, linear)],
        )


def _deliver(draft: Draft, fit: Callable[[], dict[str, DataFrame]]) -> None:
    model_name = fit.__name__
    try:
        tables = fit()
    except NotEnoughData as error:
        log.warning("The %s model was not fitted: %s", model_name, error)
        draft.notes["failed_models"][model_name] = str(error)
        draft.drop(*[name for name in MONTHLY_OUTPUTS if name.startswith(model_name)])
    except Exception as error:
        log.exception("The %s model broke off", model_name)
        draft.notes["failed_models"][model_name] = str(error)
        draft.notes["broken_models"].append(model_name)
    else:
        draft.replace_all(tables)


def summarize_mining_outputs(outputs: Snapshot) -> DataFrame:
    """Return the row count, estimate count and actual sales of each published monthly table."""
    summaries = [
        outputs.read(name).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            F.count(estimate_column).alias("estimate_count"),
            (total(sales_column) if sales_column else F.lit(None))
            .cast(MONEY_TOTAL)
            .alias("total_sales"),
        )
        for name, (estimate_column, sales_column) in MONTHLY_OUTPUTS.items()
        if name in outputs.tables
    ]
    return union_by_name(
        [create_small_df(outputs.store.spark, [], _OUTPUT_SUMMARY_SCHEMA), *summaries]
    )


def run_daily_mining(
    spark: SparkSession, warehouse: Star | str, output: str
) -> Snapshot:
    """Atomically publish ``segments``, ``daily_history`` and the 30-day ``daily_forecast``.

    These segments count each customer's lines that have an order id, with or without a date.
    """
    star = open_star(spark, warehouse)
    txn = TableStore(spark, output).begin()

    def write_segments() -> None:
        totals = customers.filter_known_customers(
            customers.totals_by_order_id(star.facts), star
        )
        txn.replace("segments", segment(totals).table)

    with scratch_scope():
        run_concurrently(spark, write_segments, partial(write_daily_trend, txn, star))
    return txn.publish()


def write_daily_trend(draft: Draft, star: Star) -> None:
    """Write ``daily_history`` and the ``daily_forecast`` derived from it."""
    history = draft.replace("daily_history", daily_trend.daily_sales(star))
    draft.replace("daily_forecast", daily_trend.trend_forecast(history))


def save_segment_model(store: TableStore, model: ClusterModel) -> None:
    """Publish a model's scaler and centroids. Previous models remain in earlier store versions."""
    txn = store.begin()
    txn.notes["segment_model"] = asdict(model)
    txn.publish()


def load_segment_model(store: TableStore) -> ClusterModel:
    """Load the most recently saved segment model."""
    model_params = store.snapshot().notes.get("segment_model")
    if model_params is None:
        raise InputError(f"No segment model has been saved at {store.location}")
    scaler = model_params["scaler"]
    scaler_args = (tuple(scaler[name]) for name in ("columns", "means", "deviations"))
    return ClusterModel(
        Scaler(*scaler_args, scaler["rows"]), tuple(map(tuple, model_params["centres"]))
    )
