"""Queries for KPIs, the dashboard and pricing rules."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics import dashboard, kpis, pricing, sketches
from ordermill.functions.times import MINUTE
from ordermill.plans.inputs import read_clean_backlog, read_table, create_working_copy
from ordermill.schema import FACT_ORDERS, KPI_CITY, KPI_LOG, ORDERS_LIVE
from ordermill.sources.warehouse import Warehouse
from ordermill.star import summaries


def city_kpi_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute and store revenue, order value, failures and cancellations per city."""
    warehouse = create_working_copy(spark, data_dir, FACT_ORDERS)
    summaries.refresh_city_kpis(warehouse)
    return warehouse[KPI_CITY].read()


def batch_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the KPI log, which holds non-cumulative city KPIs for each load batch."""
    warehouse = create_working_copy(spark, data_dir, FACT_ORDERS)
    summaries.rebuild_kpi_log(warehouse)
    return warehouse[KPI_LOG].read()


def daily_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sums and counts per date and city, so that lookups avoid scanning the fact table."""
    warehouse = create_working_copy(spark, data_dir, FACT_ORDERS)
    summaries.rebuild_daily_kpis(warehouse)
    return _daily_summary(warehouse, "units")


def daily_kpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the backlog, including late-arriving orders, into the stored daily summary."""
    warehouse = create_working_copy(spark, data_dir, FACT_ORDERS)
    summaries.rebuild_daily_kpis(warehouse)
    summaries.add_to_daily_kpis(warehouse, read_clean_backlog(spark, data_dir))
    return _daily_summary(warehouse, "new_orders")


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's three totals and four city charts in one pass over the hot table."""
    return dashboard.build_dashboard_metrics(
        dashboard.build_totals_snapshot(read_table(spark, data_dir, ORDERS_LIVE))
    )


def dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three headline KPIs, formatted for display."""
    return dashboard.build_kpi_tiles(read_table(spark, data_dir, ORDERS_LIVE))


def failed_or_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed or cancelled hot orders counted in the dashboard's failure charts."""
    return dashboard.get_follow_up_orders(read_table(spark, data_dir, ORDERS_LIVE))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hot table KPIs for every combination of city, category, payment type and tier."""
    return kpis.cube(read_table(spark, data_dir, ORDERS_LIVE))


def failure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute failure and cancellation rates, and the affected revenue, across six dimensions."""
    return kpis.compute_failure_rates(read_table(spark, data_dir, ORDERS_LIVE))


def minute_kpi_trend(
    spark: SparkSession, data_dir: str, bucket: timedelta = MINUTE
) -> DataFrame:
    """Compute fact table KPIs per ``bucket`` of order time (one minute by default)."""
    trend = kpis.compute_kpi_trend(read_table(spark, data_dir, FACT_ORDERS), bucket)
    return trend.withColumnRenamed("bucket_start", "minute_start")


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's peak and off-peak hours of the week."""
    return kpis.compute_hour_of_week_load(read_table(spark, data_dir, FACT_ORDERS))


def revenue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross sales, discounts, tax and shipping per country and month."""
    return kpis.compute_revenue_breakdown(read_table(spark, data_dir, FACT_ORDERS))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per city."""
    return sketches.estimate_order_value_quantiles(
        read_table(spark, data_dir, FACT_ORDERS)
    )


def clamp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the quantity, unit price and shipping of hot orders to the shop's minimums."""
    clamped = pricing.clamp_to_minimums(read_table(spark, data_dir, ORDERS_LIVE))
    return clamped.select("order_id", *pricing.MINIMUMS, "was_clamped")


def price_orders(
    spark: SparkSession,
    data_dir: str,
    discount_rate: Decimal = Decimal("0.10"),
    tax_rate: Decimal = pricing.TAX_RATE,
) -> DataFrame:
    """Reprice hot orders at the given discount and tax rates, returning new and previous totals."""
    live_orders = read_table(spark, data_dir, ORDERS_LIVE)
    repriced = pricing.reprice(
        live_orders.withColumn("previous_total", F.col("total_amount")),
        discount_rate,
        tax_rate,
    )
    return repriced.select(
        "order_id", "discount", "tax", "total_amount", "previous_total"
    )


def total_amount_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facts whose total is inconsistent with price, quantity, discount, tax and shipping."""
    return pricing.find_inconsistent_totals(read_table(spark, data_dir, FACT_ORDERS))


def _daily_summary(warehouse: Warehouse, measure: str) -> DataFrame:
    summary = warehouse[summaries.DAILY_KPIS].read()
    revenue = F.col("revenue").cast("double")
    return summary.select(
        "order_date",
        "city",
        "order_count",
        measure,
        revenue,
        "failed_payments",
        "cancelled_orders",
    )
