"""Queries on customer purchasing behaviour."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.analytics import customers, sketches
from ordermill.plans.inputs import read_table
from ordermill.schema import FACT_ORDERS


def customer_activity(
    spark: SparkSession, data_dir: str, period: str = "month"
) -> DataFrame:
    """Compute each customer's order count, spend and average order value per day, week or month."""
    return customers.compute_customer_activity(
        read_table(spark, data_dir, FACT_ORDERS), period
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for each weekly customer cohort."""
    return customers.compute_cohort_retention(read_table(spark, data_dir, FACT_ORDERS))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, FACT_ORDERS))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the time between purchases for each repeat customer."""
    return customers.compute_purchase_gap_stats(
        read_table(spark, data_dir, FACT_ORDERS)
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and four-week active customers per country."""
    return sketches.estimate_active_customers(read_table(spark, data_dir, FACT_ORDERS))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products that each account for at least 0.5% of all orders."""
    return sketches.find_heavy_hitters(read_table(spark, data_dir, FACT_ORDERS))
