"""Fitting, publishing and loading the Spark ML models.

A model's features are a mapping from names to column expressions. The names are published with
the model and validated on load to prevent a feature mismatch between training and scoring.
"""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit

from cardscope.functions.columns import or_zero
from cardscope.operators.grids import build_grid
from cardscope.storage.store import Store

Features = Mapping[str, Column]


def one_hot(column: str, values: Iterable) -> dict[str, Column]:
    """One-hot encodes a column over the given values; unknown and null values set no indicator."""
    return {f"{column}={value}": col(column) == value for value in values}


def feature_vector(features: Features) -> Column:
    """Assembles the features into a vector, replacing nulls with 0."""
    return array_to_vector(
        array(*[or_zero(value.cast("double")) for value in features.values()])
    )


def fit_supervised(
    estimator: Estimator, examples: DataFrame, features: Features, label: Column
) -> Model:
    """Fits the estimator with a weak prior of one all-zero example each for the labels 0 and 1.

    The prior keeps the fit well-defined when a new portfolio has no examples or only one label value.
    """
    zero_vector = feature_vector(dict.fromkeys(features, lit(0)))
    prior = build_grid(examples.sparkSession, label=lit([0.0, 1.0])).withColumn(
        "features", zero_vector
    )
    labelled = examples.select(label.cast("double"), feature_vector(features))
    training_data = prior.union(labelled).persist()
    try:
        return estimator.fit(training_data)
    finally:
        training_data.unpersist()


def publish_model(store: Store, name: str, model: Model, features: Features) -> None:
    """Saves a model to a new directory and registers it in the store as the current version of `name`."""
    model_dir = f"{name}/{uuid.uuid4().hex}"
    with store.update() as update:
        model.save(f"{store.path}/{model_dir}")
        update.properties[name] = {"folder": model_dir, "features": list(features)}


def apply_model(
    store: Store, name: str, model_type: type[Model], df: DataFrame, features: Features
) -> DataFrame:
    """Loads the current version of the named model from the store and applies it to `df`."""
    metadata = store.properties.get(name)
    if metadata is None:
        raise FileNotFoundError(f"{store.path} holds no published model {name}")
    if metadata["features"] != list(features):
        raise ValueError(
            f"the stored model {name} was fitted on other features; train it again"
        )
    model = model_type.load(f"{store.path}/{metadata['folder']}")
    return model.transform(df.withColumn("features", feature_vector(features)))


def train_classifier(
    store: Store, name: str, examples: DataFrame, features: Features, label_col: str
) -> None:
    """Fits and publishes a logistic regression, whose scores can be interpreted as probabilities.

    With so few features, iteratively reweighted least squares converges in a few passes over the data.
    """
    estimator = GeneralizedLinearRegression(family="binomial", regParam=0.003, tol=1e-3)
    publish_model(
        store,
        name,
        fit_supervised(estimator, examples, features, col(label_col)),
        features,
    )


def with_score(store: Store, name: str, df: DataFrame, features: Features) -> DataFrame:
    """Adds `score`, the positive-class probability predicted by the stored classifier."""
    scored = apply_model(store, name, GeneralizedLinearRegressionModel, df, features)
    return scored.select(*df.columns, col("prediction").alias("score"))
