"""Predict the probability that an order's payment fails."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.measures import is_failed
from ordermill.functions.times import filter_valid_order_times, utc_hour
from ordermill.models.logistic import fit_logistic_regression
from ordermill.operators.skew import lookup_join
from ordermill.session import checkpointed

# Prior strength, in orders, for smoothing a customer's failure rate towards the global rate.
_PRIOR_ORDERS = 20


def score_payment_failures(
    facts: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the facts before ``cutoff`` and score the ``orders`` on or after that date.

    The features are payment type, time of day, amount, and the customer's historical failure rate.
    ``is_failed`` is returned for evaluation only and does not affect the score.
    """
    # Deduplicate, since a duplicate fact would be counted twice and leak its own label.
    training_df = _extract_features(
        filter_valid_order_times(facts).filter(F.col("order_date") < cutoff)
    ).distinct()
    customer_stats = checkpointed(
        training_df.groupBy("customer_id").agg(
            F.count("*").alias("orders"),
            F.count_if("is_failed").alias("failures"),
            F.count("log_amount").alias("amounts"),
            F.sum("log_amount").alias("log_total"),
        )
    )
    global_rate, mean_log_amount = customer_stats.agg(
        F.coalesce((F.sum("failures") + 1) / (F.sum("orders") + 2), F.lit(0.5)),
        F.zeroifnull(F.try_divide(F.sum("log_total"), F.sum("amounts"))),
    ).first()

    def with_failure_rate(
        df: DataFrame, excluded_orders: int, excluded_failures: Column | int
    ) -> DataFrame:
        """Impute nulls and add the log of the customer's smoothed leave-one-out failure rate."""
        failures = (
            F.zeroifnull("failures") - excluded_failures + _PRIOR_ORDERS * global_rate
        )
        rate = failures / (F.zeroifnull("orders") - excluded_orders + _PRIOR_ORDERS)
        imputed_df = df.fillna({"log_amount": mean_log_amount, "customer_id": ""})
        return lookup_join(imputed_df, customer_stats, "customer_id").withColumn(
            "log_rate", F.log(rate)
        )

    probability = fit_logistic_regression(
        with_failure_rate(
            training_df,
            excluded_orders=1,
            excluded_failures=F.col("is_failed").cast("int"),
        ),
        outcome="is_failed",
        numbers=["log_amount", "log_rate"],
        categories=["payment_type", "day_part"],
    )
    scoring_df = _extract_features(
        filter_valid_order_times(orders).filter(F.col("order_date") >= cutoff)
    )
    return with_failure_rate(scoring_df, excluded_orders=0, excluded_failures=0).select(
        "order_id", probability.alias("failure_probability"), "is_failed"
    )


def _extract_features(orders: DataFrame) -> DataFrame:
    amount = F.col("total_amount")
    return orders.select(
        "order_id",
        "customer_id",
        F.lower(F.trim("payment_type")).alias("payment_type"),
        F.floor(utc_hour("order_ts") / 6).cast("string").alias("day_part"),
        F.when(amount > 0, F.log(amount)).alias("log_amount"),
        is_failed().alias("is_failed"),
    )
