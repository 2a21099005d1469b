"""Linear and random forest regression, fitted on a whole table or per group."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillstar.errors import InputError, NotEnoughData
from tillstar.operators import solvers
from tillstar.operators.sampling import SEED
from tillstar.schemas import DOUBLE

NUM_TREES = 100
# MLlib's maximum tree depth, and enough bins for every day of the year to be a candidate split.
_MAX_DEPTH = 30
_MAX_BINS = 366

# Pickle the solvers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(solvers)


@dataclass(frozen=True)
class LinearModel:
    """A fitted least-squares model whose ``coefficients`` apply to the unscaled features."""

    intercept: float
    coefficients: dict[str, float]

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        terms = (
            F.col(feature) * weight for feature, weight in self.coefficients.items()
        )
        return df.withColumn(name, sum(terms, F.lit(self.intercept)))


@dataclass(frozen=True)
class ForestModel:
    """An MLlib random forest fitted on mean-centred labels.

    Predictions add ``mean`` back and are clipped to the range of the training labels.
    """

    features: tuple[str, ...]
    forest: RandomForestRegressionModel
    mean: float
    lowest: float
    highest: float

    @property
    def importances(self) -> dict[str, float]:
        """Each feature's share of the error reduction, averaged over the trees."""
        return dict(
            zip(self.features, self.forest.featureImportances.toArray().tolist())
        )

    def predict(self, df: DataFrame, name: str = "prediction") -> DataFrame:
        scored = self.forest.transform(
            df.withColumn("_features", _feature_vector(self.features))
        )
        prediction = F.col("_prediction") + self.mean
        clipped = F.greatest(
            F.lit(self.lowest), F.least(prediction, F.lit(self.highest))
        )
        return scored.withColumn(name, clipped).drop("_features", "_prediction")


def fit_linear(train: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Fit least squares with an intercept on integer features, using a single aggregation.

    Calendar features are nearly collinear, and exactly collinear on short series. MLlib then
    returns an arbitrary optimal solution, whereas exact sums always give the minimum-norm one.
    """
    dtypes = dict(train.dtypes)
    if non_integer := [name for name in features if not dtypes[name].endswith("int")]:
        raise InputError(
            f"Features must be whole numbers, but {', '.join(non_integer)} are not"
        )
    terms = [F.lit(1), *(F.col(name).cast("decimal(19,0)") for name in features)]
    cross_products = [
        F.struct(*[F.sum(a * b) for b in (*terms, F.col(label))]) for a in terms
    ]
    sums = train.dropna(subset=[*features, label]).agg(*cross_products).first()
    if sums[0][0] is None:
        raise NotEnoughData("A linear model needs at least one training row")
    intercept, *weights = solvers.least_squares(sums)
    return LinearModel(intercept, dict(zip(features, weights)))


def fit_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> ForestModel:
    """Fit fully grown trees on bootstrap samples, considering every feature at each split."""
    df = train.select(*features, label).dropna()
    aggregates = [agg_fn(label) for agg_fn in (F.count, F.sum, F.min, F.max)]
    row_count, label_sum, *label_range = df.agg(*aggregates).first()
    if not row_count:
        raise NotEnoughData("A forest needs at least one training row")
    # MLlib samples per partition, so partitioning and row order must depend only on the data.
    partitioned = df.repartition(row_count // 1_000_000 + 1, F.xxhash64(*df.columns))
    # On small inputs, some trees get an empty bootstrap sample and predict 0. Centre the labels so
    # that those trees predict the mean.
    mean = float(label_sum / row_count)
    examples = partitioned.sortWithinPartitions(*df.columns).select(
        _feature_vector(features).alias("_features"),
        (F.col(label) - mean).alias("label"),
    )
    regressor = RandomForestRegressor(
        featuresCol="_features",
        predictionCol="_prediction",
        numTrees=trees,
        maxDepth=_MAX_DEPTH,
        maxBins=_MAX_BINS,
        featureSubsetStrategy="all",
        seed=seed,
    )
    return ForestModel(
        tuple(features), regressor.fit(examples), mean, *map(float, label_range)
    )


def predict_linear_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    name: str = "prediction",
) -> DataFrame:
    """Fit least squares to each group's labelled rows, and predict all of its rows."""
    return _fit_predict_per_group(
        df, key, features, label, name, solvers.linear_predictions
    )


def predict_forest_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    name: str = "prediction",
    trees: int = NUM_TREES,
    seed: int = SEED,
) -> DataFrame:
    """Fit a random forest to each group's labelled rows, and predict all of its rows."""
    solver = partial(solvers.forest_predictions, trees=trees, seed=seed)
    return _fit_predict_per_group(df, key, features, label, name, solver)


def _fit_predict_per_group(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    name: str,
    solver: Callable,
) -> DataFrame:
    """Fit and score all groups in parallel, avoiding the job per group that MLlib would need.

    Each group runs in a single task, so it must be a short series, such as monthly totals, rather
    than raw order lines.
    """
    features = list(features)

    def fit_and_predict(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(features)
        labels = pdf[label].astype(float).to_numpy()
        return pdf.assign(**{name: solver(pdf[features].to_numpy(), labels)})

    output_schema = StructType([*df.schema, StructField(name, DOUBLE)])
    return df.groupBy(key).applyInPandas(fit_and_predict, output_schema)


def _feature_vector(features: Sequence[str]) -> Column:
    return array_to_vector(F.array(*[F.col(name).cast("double") for name in features]))
