"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of order rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import filter_valid_order_times
from ordermill.operators.skew import frequent_values

# 2 ** 14 registers give a standard error of about 0.8%.
_HLL_LOG_REGISTERS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 2_000


def estimate_active_customers(
    orders: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct customers per country and date over trailing windows of ``window_days``.

    One HyperLogLog sketch is built per country and date, then merged for longer windows.
    """
    # Hash the id first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LOG_REGISTERS)
    daily_sketches = (
        filter_valid_order_times(orders)
        .groupBy("country", "order_date")
        .agg(sketch.alias("customers"))
    )
    country_window = Window.partitionBy("country").orderBy(F.unix_date("order_date"))
    estimates = {
        f"active_{days}d": F.hll_sketch_estimate(
            F.hll_union_agg("customers").over(country_window.rangeBetween(1 - days, 0))
        )
        for days in window_days
    }
    return daily_sketches.withColumns(estimates).drop("customers")


def estimate_order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per city. Each result is a value observed in that city."""
    probabilities = [pct / 100 for pct in percentiles]
    city_stats = orders.groupBy("city").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx("total_amount", probabilities, _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = {f"p{pct}": F.col("quantiles")[i] for i, pct in enumerate(percentiles)}
    return city_stats.withColumns(quantiles).drop("quantiles")


def find_heavy_hitters(
    orders: DataFrame,
    dimensions: Sequence[str] = ("customer_id", "product_id"),
    min_support: float = 0.005,
) -> DataFrame:
    """Return each value whose share of the orders is at least ``min_support``, with its count.

    Counts are exact, because frequent-item sketches would all have to be merged in a single task.
    """
    heavy_hitters = (
        frequent_values(orders, dimension, min_support).select(
            F.lit(dimension), dimension, "count"
        )
        for dimension in dimensions
    )
    return reduce(DataFrame.union, heavy_hitters).toDF(
        "dimension", "key_value", "order_count"
    )
