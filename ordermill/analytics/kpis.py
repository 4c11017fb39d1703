"""Order KPIs by location, time and other dimensions.

Orders are partially aggregated before the shuffle, so a heavily skewed city costs no more than
any other. Window functions run only over the aggregated rows.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    TOTAL_COLUMNS,
    is_cancelled,
    is_failed,
    order_kpis,
    order_total_aggregates,
    count_and_revenue_aggregates,
    sum_columns,
)
from ordermill.functions.money import (
    CENT,
    to_cents,
    money_sum,
    safe_divide,
    to_double_or_zero,
)
from ordermill.functions.times import (
    HOUR,
    MINUTE,
    calendar_start,
    order_date,
    period_number,
    period_start,
    filter_valid_order_times,
    utc_hour,
)
from ordermill.operators.running import sum_before, with_running_aggregates

CUBE_DIMENSIONS = ("city", "category", "payment_type", "loyalty_tier")
FAILURE_DIMENSIONS = (
    "city",
    "country",
    "category",
    "product_id",
    "payment_type",
    "loyalty_tier",
)


def compute_kpis_by(orders: DataFrame, *keys: str) -> DataFrame:
    """Compute order count, revenue, average order value, failed payments and cancellations."""
    return (
        orders.groupBy(*keys)
        .agg(*order_total_aggregates())
        .select(*keys, *order_kpis())
    )


def compute_city_kpis(orders: DataFrame) -> DataFrame:
    """Compute revenue, average order value, failed payments and cancelled orders per city."""
    return compute_kpis_by(orders, "city").drop("order_count")


def compute_kpi_trend(
    orders: DataFrame, bucket_size: timedelta = MINUTE, by: Sequence[str] = ()
) -> DataFrame:
    """Compute KPIs per order time bucket (``bucket_start``). Supports streaming DataFrames."""
    bucketed = filter_valid_order_times(orders).withColumn(
        "bucket_start", period_start("order_ts", bucket_size)
    )
    return compute_kpis_by(bucketed, "bucket_start", *by)


def compute_kpis_per_batch(facts: DataFrame) -> DataFrame:
    """Compute city KPIs per load batch. ``batch_id`` is a zero-based index in load time order."""
    batches = with_running_aggregates(
        facts.select("loaded_at").distinct(),
        keys=[],
        order=["loaded_at"],
        block=period_number("loaded_at", HOUR),
        batch_id=sum_before(F.lit(1)),
    )
    return compute_kpis_by(facts, "loaded_at", "city").join(batches, "loaded_at")


def cube(orders: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS) -> DataFrame:
    """Compute KPIs for every subset of the dimensions.

    ``rolled_up`` is a bitmask of the omitted dimensions, with the first as the most significant
    bit. Orders are pre-aggregated at the finest grain, so the cube does not expand raw rows.
    """
    base_totals = orders.groupBy(*dimensions).agg(*order_total_aggregates())
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube_totals = base_totals.cube(*dimensions).agg(
        grouping_id, *sum_columns(*TOTAL_COLUMNS)
    )
    return cube_totals.select("rolled_up", *dimensions, *order_kpis())


def compute_failure_rates(
    orders: DataFrame, dimensions: Sequence[str] = FAILURE_DIMENSIONS
) -> DataFrame:
    """Compute payment failure rate, cancellation rate and affected revenue per dimension value."""
    outcomes = {
        "failed": is_failed(),
        "cancelled": is_cancelled(),
        "affected": F.when(is_failed() | is_cancelled(), F.col("total_amount")),
    }
    return (
        orders.withColumns(outcomes)
        .unpivot(list(outcomes), list(dimensions), "dimension", "dimension_value")
        .groupBy("dimension", "dimension_value")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("failed").alias("failed_payments"),
            F.count_if("cancelled").alias("cancelled_orders"),
            _share_of_rows("failed").alias("failed_rate"),
            _share_of_rows("cancelled").alias("cancelled_rate"),
            to_double_or_zero(money_sum("affected")).alias("affected_revenue"),
        )
    )


def compute_hour_of_week_load(orders: DataFrame) -> DataFrame:
    """Compute orders, revenue, order share and rank per UTC hour of the week in each country."""
    hourly_totals = (
        filter_valid_order_times(orders)
        .groupBy(
            "country",
            (F.weekday("order_date") + 1).alias("weekday"),
            utc_hour("order_ts").alias("order_hour"),
        )
        .agg(*count_and_revenue_aggregates())
    )
    country_window = Window.partitionBy("country")
    return hourly_totals.select(
        "*",
        (F.col("order_count") / F.sum("order_count").over(country_window)).alias(
            "order_share"
        ),
        F.rank().over(country_window.orderBy(F.desc("order_count"))).alias("load_rank"),
    )


def compute_revenue_breakdown(
    orders: DataFrame, by: Sequence[str] = ("country",)
) -> DataFrame:
    """Compute gross sales, discounts, tax, shipping and stored revenue per group and month."""
    gross = (
        F.sum(to_cents("unit_price").cast("DECIMAL(18, 0)") * F.col("quantity")) * CENT
    )
    return orders.groupBy(
        *by, calendar_start(order_date(), "month").alias("order_month")
    ).agg(
        to_double_or_zero(gross).alias("gross"),
        to_double_or_zero(money_sum("discount")).alias("discount"),
        to_double_or_zero(money_sum("tax")).alias("tax"),
        to_double_or_zero(money_sum("shipping_cost")).alias("shipping"),
        to_double_or_zero(money_sum("total_amount")).alias("revenue"),
        safe_divide(money_sum("discount"), gross).alias("discount_share"),
    )


def _share_of_rows(flag_col: str) -> Column:
    return F.count_if(flag_col) / F.count("*")
