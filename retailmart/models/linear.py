"""Adapters between DataFrame columns and MLlib linear models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import array, col

from retailmart.functions.columns import ColumnOrName, sum_of

# Fitted parameters are rounded to mask differences caused by floating-point summation order.
DECIMALS = 8


def feature_vector(features: Iterable[ColumnOrName]) -> Column:
    """Assemble the columns into the ``features`` vector that MLlib expects."""
    return array_to_vector(array(*features)).alias("features")


def limit_precision(value: float) -> float:
    """Round a fitted parameter to ``DECIMALS`` decimal places."""
    return round(float(value), DECIMALS)


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Iterable[str]
) -> Column:
    """Return the linear predictor as a native expression, so it stays in whole-stage codegen."""
    terms = (
        col(name) * limit_precision(weight)
        for name, weight in zip(features, model.coefficients)
    )
    return sum_of(terms) + limit_precision(model.intercept)
