"""Linear models that are fitted by Spark ML and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit

from chatmere.session import cached

REGULARIZATION = 0.01
DEFAULT_PROBABILITY = 0.5


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a model and return the positive-class probability column, or 0.5 if either class is missing."""
    with cached(_build_training_data(df, features, label_col)) as train_df:
        min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(DEFAULT_PROBABILITY)
        model = LogisticRegression(regParam=REGULARIZATION).fit(train_df)
    return 1 / (1 + exp(-_linear_predictor(model, features)))


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column | None:
    """Fit by least squares and return the prediction column, or None if parameters outnumber rows."""
    with cached(_build_training_data(df, features, label_col)) as train_df:
        if train_df.count() <= len(features):
            return None
        model = LinearRegression(regParam=REGULARIZATION, solver="normal").fit(train_df)
    return _linear_predictor(model, features)


def _build_training_data(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    return df.select(
        vector.alias("features"), col(label_col).cast("double").alias("label")
    )


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    weighted_features = [
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    ]
    return sum(weighted_features, lit(model.intercept))
