"""Queries for product sales, regional demand and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import baskets, products
from ordermill.plans.inputs import (
    read_hot_and_archived_orders,
    read_dimension_history,
    read_table,
)
from ordermill.schema import DIM_PRODUCTS, FACT_ORDERS
from ordermill.star.dimensions import get_current_values


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue and average order value by current product category."""
    categories = get_current_values(
        read_dimension_history(spark, data_dir, DIM_PRODUCTS), DIM_PRODUCTS
    )
    return products.compute_category_totals(
        read_table(spark, data_dir, FACT_ORDERS), categories
    )


def top_products_by_city(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return the ``top`` best-selling products in each city."""
    return products.rank_best_sellers_by_city(
        read_table(spark, data_dir, FACT_ORDERS), top
    )


def product_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly product demand with week-over-week change and a four-week moving average."""
    return products.compute_weekly_demand(read_table(spark, data_dir, FACT_ORDERS))


def regional_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories whose all-time share of demand in a city exceeds their overall share."""
    orders = read_hot_and_archived_orders(
        spark, data_dir, ["country", "city", "category"]
    )
    return products.compute_regional_demand(orders)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift for product pairs that co-occur in at least two baskets."""
    return baskets.compute_product_pair_lift(read_table(spark, data_dir, FACT_ORDERS))


def product_affinity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products that are connected through their most frequent co-purchases."""
    return baskets.build_affinity_groups(read_table(spark, data_dir, FACT_ORDERS))
