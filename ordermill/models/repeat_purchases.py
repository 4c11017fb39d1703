"""Repeat purchase propensity model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import filter_valid_order_times
from ordermill.models.logistic import fit_logistic_regression
from ordermill.session import checkpointed

_FEATURES = ("log_recency", "log_recent_days", "log_pace")


def score_repeat_purchases(
    facts: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Predict the probability that each customer seen before ``cutoff`` orders within the horizon.

    The model is trained at a cutoff one horizon earlier, so all training labels precede ``cutoff``
    and there is no leakage. ``did_return`` is output for evaluation and does not affect the score.
    """
    orders = filter_valid_order_times(facts)
    days = checkpointed(orders.select("customer_id", "order_date").distinct())
    train_df = _build_customer_features(
        days, cutoff - timedelta(days=horizon_days), horizon_days
    )
    probability = fit_logistic_regression(train_df, "did_return", _FEATURES)
    past_orders = (
        orders.filter(F.col("order_date") < cutoff)
        .groupBy("customer_id")
        .agg(F.count_distinct("order_id").alias("past_orders"))
    )
    return (
        _build_customer_features(days, cutoff, horizon_days)
        .join(past_orders, "customer_id")
        .select(
            "customer_id",
            "past_orders",
            probability.alias("return_probability"),
            "did_return",
        )
    )


def _build_customer_features(
    order_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build customer features from order dates before the cutoff, plus the ``did_return`` label."""
    age_days = F.datediff(F.lit(cutoff), "order_date")
    past_age_days = F.when(age_days > 0, age_days)
    return (
        order_days.groupBy("customer_id")
        .agg(
            F.log1p(F.min(past_age_days)).alias("log_recency"),
            F.log1p(F.count_if(past_age_days <= horizon_days)).alias("log_recent_days"),
            F.log(F.count(past_age_days) / (F.max(past_age_days) + horizon_days)).alias(
                "log_pace"
            ),
            F.bool_or(age_days.between(1 - horizon_days, 0)).alias("did_return"),
        )
        .filter(F.col("log_recency").isNotNull())
    )
