"""Logistic regression on aggregated examples, shared by the binary classification models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpointed

GRID_STEP = 0.1
CATEGORY_SLOTS = 1_024

_PENALTY = 1e-3


def fit_logistic_regression(
    examples: DataFrame,
    outcome: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
    grid_step: float = GRID_STEP,
    num_hash_buckets: int = CATEGORY_SLOTS,
) -> Column:
    """Fit a model for the boolean ``outcome`` and return its probability as a column expression.

    ``numbers`` are non-null, log-scaled features. For training they are rounded to multiples of
    ``grid_step``, and identical examples are aggregated into one weighted row. All examples are
    used, but the cost per solver iteration does not grow with their number. Every value of
    ``categories``, however rare, is feature-hashed into one of ``num_hash_buckets`` buckets.
    """
    hash_buckets = {
        name: F.pmod(F.xxhash64(name), F.lit(num_hash_buckets)) for name in categories
    }
    binned_features = [
        (F.rint(F.col(name) / grid_step) * grid_step).alias(name) for name in numbers
    ]
    binned_features += [bucket.alias(name) for name, bucket in hash_buckets.items()]
    label = F.col(outcome).cast("int").alias("label")
    training_df = examples.groupBy(*binned_features, label).count()
    # Sort so that the fitted model does not depend on how the input was partitioned.
    training_df = checkpointed(training_df.orderBy(training_df.columns))
    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    total = sum(label_counts.values())
    if len(label_counts) < 2:
        # With fewer than two classes there is nothing to fit, so use the smoothed positive rate.
        return F.lit((label_counts.get(1, 0) + 1) / (total + 2))

    observed_buckets = training_df.agg(
        F.struct(*(F.sort_array(F.collect_set(name)) for name in hash_buckets))
    ).first()[0]
    indicators = (
        _one_hot(name, bucket_ids)
        for name, bucket_ids in zip(hash_buckets, observed_buckets, strict=True)
    )
    features = array_to_vector(F.concat(F.array(*numbers), *indicators))
    estimator = LogisticRegression(weightCol="count", regParam=_PENALTY, tol=1e-4)
    model = estimator.fit(training_df.withColumn("features", features))

    coefficients = iter(model.coefficients.toArray().tolist())
    terms = [F.col(name) * next(coefficients) for name in numbers]
    for bucket, bucket_ids in zip(hash_buckets.values(), observed_buckets, strict=True):
        coefficient_map = F.map_from_arrays(
            F.lit(bucket_ids), F.lit([next(coefficients) for _ in bucket_ids])
        )
        terms.append(F.zeroifnull(coefficient_map[bucket.cast("int")]))
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _one_hot(column: str, values: list[int]) -> Column:
    return F.transform(
        F.lit(values), lambda value: (value == F.col(column)).cast("double")
    )
