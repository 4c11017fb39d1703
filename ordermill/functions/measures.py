"""KPI definitions shared by batch and streaming jobs.

*Totals* are exact sums and counts, so they are additive across batches, dates and cities.
*KPIs* are the reported metrics derived from totals. Revenue includes failed and cancelled orders.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.money import (
    TOTAL_DECIMAL_TYPE,
    money_sum,
    safe_divide,
    to_double_or_zero,
)

TOTAL_COLUMNS = (
    "order_count",
    "amount_count",
    "revenue",
    "failed_payments",
    "cancelled_orders",
)
TOTALS_DDL = (
    f"order_count BIGINT, amount_count BIGINT, revenue {TOTAL_DECIMAL_TYPE}, "
    "failed_payments BIGINT, cancelled_orders BIGINT"
)


def is_failed() -> Column:
    """Return a null-safe check that the payment status is exactly ``failed``."""
    return F.col("payment_status").eqNullSafe("failed")


def is_cancelled() -> Column:
    """Return a null-safe check that the order status is exactly ``cancelled``."""
    return F.col("order_status").eqNullSafe("cancelled")


def order_total_aggregates() -> list[Column]:
    """Return the aggregate expressions for order totals. ``amount_count`` excludes null amounts."""
    return [
        F.count("*").alias("order_count"),
        F.count("total_amount").alias("amount_count"),
        money_sum("total_amount").alias("revenue"),
        F.count_if(is_failed()).alias("failed_payments"),
        F.count_if(is_cancelled()).alias("cancelled_orders"),
    ]


def count_and_revenue_aggregates() -> list[Column]:
    """Return the aggregate expressions for order count and revenue (as a double)."""
    return [
        F.count("*").alias("order_count"),
        to_double_or_zero(money_sum("total_amount")).alias("revenue"),
    ]


def sum_columns(*col_names: str) -> list[Column]:
    """Sum each column and keep its name, e.g. ``sum_columns(*TOTAL_COLUMNS)``."""
    return [F.sum(name).alias(name) for name in col_names]


def revenue_kpis() -> list[Column]:
    """Derive revenue and average order value from totals; both are null if there are no amounts."""
    revenue = F.col("revenue")
    return [
        revenue.cast("double").alias("revenue"),
        safe_divide(revenue, F.col("amount_count")).alias("avg_order_value"),
    ]


def order_kpis() -> list[Column]:
    """Derive order count, revenue, average order value, failures and cancellations from totals."""
    return [
        F.col("order_count"),
        *revenue_kpis(),
        F.col("failed_payments"),
        F.col("cancelled_orders"),
    ]
