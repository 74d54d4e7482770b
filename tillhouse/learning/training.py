"""Shared training utilities: deterministic input and a classifier that handles single-class data."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import literal_rows, union_all
from tillhouse.sources.scratch import cached, materialized

MIN_PARTITIONS = 8
ROWS_PER_PARTITION = 1_000_000
# Task completion order is nondeterministic, which adds floating-point noise to fitted weights.
# Results are rounded to this many decimals so that reruns agree.
DECIMALS = 8


@contextmanager
def cached_training_set(examples: DataFrame) -> Iterator[DataFrame]:
    """Yield the examples with `features` arrays converted to vectors, cached for iterative fitting.

    MLlib's sampling and aggregation depend on partitioning and row order. Both are derived from the
    other columns, which identify an example, so they are independent of input order and cluster size.
    """
    key_columns = examples.drop("features").columns
    with materialized(examples) as df:
        n_partitions = max(MIN_PARTITIONS, math.ceil(df.count() / ROWS_PER_PARTITION))
        partitioned_df = df.repartition(n_partitions, *key_columns)
        sorted_df = partitioned_df.sortWithinPartitions(*key_columns, "features")
        with cached(
            sorted_df.withColumn("features", array_to_vector(F.col("features")))
        ) as training_set:
            yield training_set


def fit_classifier(examples: DataFrame, feature_count: int) -> LogisticRegressionModel:
    """Fit a logistic regression of a binary `label` on a `features` array.

    One all-zero example per class acts as a weak prior, so a history too short to contain both
    classes produces a conservative model instead of an error.
    """
    prior = literal_rows(
        examples.sparkSession,
        "label double, features array<double>",
        ({"label": label, "features": [0.0] * feature_count} for label in (0.0, 1.0)),
    )
    with cached_training_set(union_all([examples, prior])) as training_set:
        return LogisticRegression(regParam=1e-4, maxIter=50, tol=1e-5).fit(training_set)


def weighted_sum(weights: Sequence[float]) -> Column:
    """Return the dot product of `features` and `weights` as an expression that supports codegen."""
    terms = (
        F.col("features")[index] * float(weight) for index, weight in enumerate(weights)
    )
    return sum(terms, F.lit(0.0))


def probability(model: LogisticRegressionModel) -> Column:
    """Return the model's positive-class probability for a row's `features`."""
    margin = weighted_sum(model.coefficients.toArray()) + model.intercept
    return F.round(1 / (1 + F.exp(-margin)), DECIMALS)
