"""Apply a fitted linear model as a native column expression."""

import json

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    from_json,
    get,
    lit,
    transform,
    unwrap_udt,
)


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """Return the intercept plus the dot product of the coefficients and the `features` column.

    `model.transform` would send the model to the executors with its training summary, which cannot
    be serialized in a session that has ever used an `Observation`.
    """
    weights = from_json(
        lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    vector = unwrap_udt("features")

    def apply_weight(value: Column, index: Column) -> Column:
        return value * get(weights, coalesce(get(vector["indices"], index), index))

    terms = transform(vector["values"], apply_weight)
    return aggregate(terms, lit(model.intercept), lambda acc, x: acc + x)
