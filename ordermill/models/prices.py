"""Estimate each product's typical price by iterative sigma clipping until no outliers remain.

The facts are reduced to a histogram of prices in cents. Each iteration runs one aggregation and one
join over the products that have not converged. All comparisons use exact integer arithmetic, so a
price exactly on the threshold is kept regardless of its magnitude.

Four integers summarize a product's n prices. The prices sum to ``n * centre + excess``, where
``centre`` is the mean rounded to whole cents. Their squared deviations from ``centre`` sum to
``(n - 1) * spread + rest``, a total that could itself overflow a decimal.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import to_cents
from ordermill.operators.skew import lookup_join
from ordermill.session import checkpointed

MAX_DEVIATIONS = 3

_WIDE_DECIMAL = "DECIMAL(38, 0)"
# Prices are split into high and low digits in this base so their products sum without overflow.
_BASE = 10**9
# A term of this magnitude dominates all later terms, so larger values can safely be clamped.
_DOMINANCE_THRESHOLD = "1e21BD"


def compute_clipped_price_stats(facts: DataFrame) -> DataFrame:
    """Return per-product inlier and outlier counts, and the inlier mean and standard deviation."""
    histogram = checkpointed(
        facts.groupBy("product_id", to_cents("unit_price").alias("price")).count()
    )
    iteration_stats = [checkpointed(_moments(histogram))]
    while not (unconverged := iteration_stats[-1].filter("NOT is_settled")).isEmpty():
        inliers = lookup_join(histogram, unconverged, "product_id").filter(
            _is_inlier("price")
        )
        histogram = checkpointed(inliers.select(histogram.columns))
        iteration_stats.append(checkpointed(_moments(histogram)))

    converged = reduce(DataFrame.union, iteration_stats).filter("is_settled")
    return converged.join(
        iteration_stats[0].selectExpr("product_id", "n AS all"), "product_id"
    ).selectExpr(
        "product_id",
        "n AS kept_count",
        "`all` - n AS outlier_count",
        "(centre + double(excess) / n) / 100 AS mean_price",
        "sqrt(spread + try_divide(rest - pow(excess, 2) / n, n - 1)) / 100 AS price_stddev",
    )


def _moments(histogram: DataFrame) -> DataFrame:
    """Return each product's ``n``, four summary integers, and whether min and max are inliers."""
    digits = histogram.selectExpr(
        "*",
        f"CAST(count AS {_WIDE_DECIMAL}) AS weight",
        *_split_high_low("price", "h", "l"),
    )
    weighted_terms = {
        name: " * ".join(["weight", *name]) for name in ("h", "l", "hh", "hl", "ll")
    }
    sums = digits.groupBy("product_id").agg(
        F.sum("count").alias("n"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in weighted_terms.items()),
    )
    # Digits of the sum of squared deviations, most significant first, for long division by n - 1.
    sum_of_squares_digits = (
        "hh - 2 * ch * h + ch * ch * count",
        "2 * (hl - ch * l - cl * h + ch * cl * count)",
        "ll - 2 * cl * l + cl * cl * count",
    )
    moments = (
        sums.selectExpr(
            "*", f"h * {_BASE} + l AS total", f"CAST(n AS {_WIDE_DECIMAL}) AS count"
        )
        .selectExpr(
            "*", "bigint(round(total / n)) AS centre", "0 AS spread", "0 AS rest"
        )
        .selectExpr(
            "*",
            "total - count * centre AS excess",
            *_split_high_low("centre", "ch", "cl"),
        )
    )
    for digit in sum_of_squares_digits:
        dividend = f"(rest * {_BASE} + {digit})"
        divisor = "greatest(n - 1, 1)"
        quotient = F.expr(
            f"CAST(spread AS {_WIDE_DECIMAL}) * {_BASE} + {dividend} div {divisor}"
        )
        remainder = F.expr(f"{dividend} % {divisor}")
        moments = moments.withColumns({"spread": quotient, "rest": remainder})
    is_converged = (_is_inlier("lowest") & _is_inlier("highest")).alias("is_settled")
    return moments.select(
        "product_id", "n", "centre", "excess", "spread", "rest", is_converged
    )


def _is_inlier(price_col: str) -> Column:
    """Check ``(price - mean) ** 2 <= 9 * variance``, multiplied through by ``n - 1`` and ``n``."""

    def clamp(term: str) -> str:
        return (
            f"least(greatest({term}, -{_DOMINANCE_THRESHOLD}), {_DOMINANCE_THRESHOLD})"
        )

    max_z_squared = MAX_DEVIATIONS**2
    deviation = f"CAST({price_col} - centre AS {_WIDE_DECIMAL})"
    cross_term = f"2 * {deviation} * excess"
    leading_term = clamp(f"{deviation} * {deviation} - {max_z_squared} * spread")
    refined_term = clamp(
        f"{leading_term} * (n - 1) - {max_z_squared} * rest - {cross_term}"
    )
    return F.expr(
        f"{refined_term} * n + {cross_term} + {max_z_squared + 1} * excess * excess <= excess * excess div n"
    )


def _split_high_low(column: str, high_alias: str, low_alias: str) -> list[str]:
    remainder = f"pmod({column}, {_BASE})"
    return [
        f"({column} - {remainder}) div {_BASE} AS {high_alias}",
        f"{remainder} AS {low_alias}",
    ]
