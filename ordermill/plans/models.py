"""Queries that fit models on the fact table. Predictive models train only on pre-cutoff data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.models.forecast import forecast_city_demand
from ordermill.models.payment_failures import score_payment_failures
from ordermill.models.prices import compute_clipped_price_stats
from ordermill.models.recommendations import recommend_products
from ordermill.models.repeat_purchases import score_repeat_purchases
from ordermill.models.segments import segment_customers
from ordermill.plans.inputs import read_table, read_tables
from ordermill.schema import FACT_ORDERS, ORDERS_LIVE


def product_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's typical price and spread, excluding outliers."""
    return compute_clipped_price_stats(read_table(spark, data_dir, FACT_ORDERS))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, order count and spend (RFM)."""
    return segment_customers(read_table(spark, data_dir, FACT_ORDERS))


def payment_failure_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 10)
) -> DataFrame:
    """Predict each hot order's payment failure probability, training on facts before the cutoff."""
    return score_payment_failures(
        *read_tables(spark, data_dir, FACT_ORDERS, ORDERS_LIVE), cutoff
    )


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 2)
) -> DataFrame:
    """Predict each customer's probability of ordering again within four weeks."""
    return score_repeat_purchases(read_table(spark, data_dir, FACT_ORDERS), cutoff)


def city_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 16)
) -> DataFrame:
    """Return two weeks of forecast and actual daily order counts per city."""
    return forecast_city_demand(read_table(spark, data_dir, FACT_ORDERS), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 5, 2)
) -> DataFrame:
    """Recommend five products per customer, excluding those they have already ordered."""
    return recommend_products(read_table(spark, data_dir, FACT_ORDERS), cutoff)
