"""Binary logistic regression shared by the modeling jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, exp, lit

from shardmill.scratch import stage


def feature_array(features: Sequence[Column]) -> Column:
    """Assemble numeric and boolean columns into a `features` array of doubles, replacing nulls with 0."""
    return array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    ).alias("features")


def fit_logistic_regression(examples: DataFrame, prior_strength: float = 1.0) -> Column:
    """Fit a logistic regression of the boolean `label` on `features` and return its probability as a column expression.

    Duplicate examples are aggregated into one weighted row. The jobs' features have low cardinality, so the examples
    are read once and the optimizer iterates over a small table, in a fixed order that makes the fit reproducible.

    `prior_strength` controls L2 regularization, whose effect decreases as the number of examples grows. If either
    class is missing, no model is fitted and every row gets the Laplace-smoothed positive rate.
    """
    weighted_examples = stage(
        examples.groupBy("features", "label")
        .count()
        .sortWithinPartitions("features", "label")
    )
    class_counts = dict(weighted_examples.groupBy("label").sum("count").collect())
    total = sum(class_counts.values())
    if len(class_counts) < 2:
        return lit((class_counts.get(True, 0) + 1) / (total + 2))
    training = weighted_examples.withColumns(
        {"features": array_to_vector("features"), "label": col("label").cast("double")}
    )
    model = LogisticRegression(
        regParam=prior_strength / total, weightCol="count", tol=1e-4
    ).fit(training)
    terms = (
        col("features")[index] * float(weight)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
