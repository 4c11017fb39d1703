"""Product and category demand, by location and over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    TOTAL_COLUMNS,
    order_total_aggregates,
    revenue_kpis,
    sum_columns,
)
from ordermill.functions.money import money_sum, to_double_or_zero
from ordermill.functions.times import calendar_start, filter_valid_order_times


def compute_category_totals(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute order count, product count, units and revenue per category.

    Products without a category are grouped under null. Facts are aggregated per product before
    joining ``categories``, so the join is one-to-one.
    """
    product_totals = facts.groupBy("product_id").agg(
        *order_total_aggregates(), F.sum("quantity").alias("units")
    )
    return (
        product_totals.join(categories, "product_id", "left")
        .groupBy("category")
        .agg(F.count("*").alias("product_count"), *sum_columns("units", *TOTAL_COLUMNS))
        .select("category", "order_count", "product_count", "units", *revenue_kpis())
    )


def rank_best_sellers_by_city(orders: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` products by units per country and city, breaking ties by lowest id.

    Spark applies the rank limit within each task before the shuffle, so at most ``top`` rows per
    task reach the final ranking of a city.
    """
    rank_window = Window.partitionBy("country", "city").orderBy(
        F.desc("units"), "product_id"
    )
    return (
        orders.groupBy("country", "city", "product_id")
        .agg(*_sales_aggregates())
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top)
        .select("country", "city", "position", "product_id", "units", "revenue")
    )


def compute_weekly_demand(orders: DataFrame) -> DataFrame:
    """Compute weekly units and revenue per product.

    Includes the week-over-week change and four-week moving average of units. A week without sales
    has no row, and counts as zero units in both metrics.
    """
    product_window = Window.partitionBy("product_id").orderBy(F.unix_date("week_start"))
    previous_week_units = F.zeroifnull(
        F.sum("units").over(product_window.rangeBetween(-7, -7))
    )
    units_4w = F.sum("units").over(product_window.rangeBetween(-21, 0))
    return (
        filter_valid_order_times(orders)
        .groupBy(
            "product_id",
            calendar_start(F.col("order_date"), "week").alias("week_start"),
        )
        .agg(*_sales_aggregates())
        .withColumns(
            {
                "units_change": F.col("units") - previous_week_units,
                "avg_units_4w": units_4w / 4,
            }
        )
    )


def compute_regional_demand(orders: DataFrame) -> DataFrame:
    """Compute each category's share of a city's orders, and its lift over the global share.

    The window functions process one row per location and category, regardless of order volume.
    """
    group_keys = ["country", "city", "category"]

    def count_orders_by(*keys: str) -> Column:
        return F.sum("order_count").over(Window.partitionBy(*keys))

    local_share = F.col("order_count") / count_orders_by("country", "city")
    global_share = count_orders_by("category") / count_orders_by()
    return (
        orders.dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(F.count("*").alias("order_count"))
        .withColumns({"local_share": local_share, "lift": local_share / global_share})
    )


def _sales_aggregates() -> list[Column]:
    return [
        F.sum("quantity").alias("units"),
        to_double_or_zero(money_sum("total_amount")).alias("revenue"),
    ]
