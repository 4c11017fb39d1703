"""Metrics for the operations dashboard, which reports on raw orders as they are ingested.

Unlike the KPI tables, the dashboard shows null sums as 0. Orders with a null city are included in
its totals but excluded from its charts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.measures import (
    TOTAL_COLUMNS,
    is_cancelled,
    is_failed,
    order_kpis,
    order_total_aggregates,
)
from ordermill.functions.money import format_dollars


def with_grand_total(city_totals: DataFrame) -> DataFrame:
    """Aggregate totals per non-null city (``scope = 'city'``) and overall (``scope = 'total'``).

    A rollup would do the same, but returns no grand total row for empty input.
    """
    per_scope = city_totals.selectExpr(
        "stack(2, 'total', NULL, 'city', city) AS (scope, city)", *TOTAL_COLUMNS
    ).filter("scope = 'total' OR city IS NOT NULL")
    default_total = city_totals.sparkSession.range(1).select(
        F.lit("total").alias("scope")
    )
    return (
        per_scope.unionByName(default_total, allowMissingColumns=True)
        .groupBy("scope", "city")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in TOTAL_COLUMNS))
    )


def build_totals_snapshot(orders: DataFrame) -> DataFrame:
    """Compute per-city and grand totals in a single pass over the orders."""
    return with_grand_total(orders.groupBy("city").agg(*order_total_aggregates()))


def build_dashboard_metrics(totals: DataFrame) -> DataFrame:
    """Unpivot the output of ``build_totals_snapshot`` into one row per metric and city.

    The result covers three totals and four city charts. ``position`` orders a chart's cities by
    name, and is 0 for the totals. The two failure charts omit cities with a count of zero.
    """
    is_city = F.col("scope") == "city"
    metrics = F.array(
        _metric_struct("total_revenue", "revenue", ~is_city),
        _metric_struct("total_orders", "order_count", ~is_city),
        _metric_struct("average_order_value", "avg_order_value", ~is_city),
        _metric_struct("revenue_by_city", "revenue", is_city),
        _metric_struct("aov_by_city", "avg_order_value", is_city),
        *(
            _metric_struct(
                f"{count_col}_by_city", count_col, is_city & (F.col(count_col) > 0)
            )
            for count_col in ("failed_payments", "cancelled_orders")
        ),
    )
    position = F.row_number().over(Window.partitionBy("metric").orderBy("city"))
    return (
        totals.select("scope", "city", *order_kpis())
        .select("scope", "city", F.inline(metrics))
        .filter("is_shown")
        .withColumn("position", F.when(is_city, position).otherwise(0))
        .select("metric", "city", "position", "metric_value")
    )


def build_kpi_tiles(orders: DataFrame) -> DataFrame:
    """Return formatted revenue, order count and average order value, or ``N/A`` for empty input."""
    return format_kpi_tiles(orders.agg(*order_total_aggregates()))


def format_kpi_tiles(grand_total: DataFrame) -> DataFrame:
    """Format a single row of totals as KPI tiles (see ``build_kpi_tiles``)."""
    tile_exprs = {
        "total_revenue": format_dollars(F.zeroifnull("revenue")),
        "total_orders": F.col("order_count").cast("string"),
        "average_order_value": format_dollars(F.try_divide("revenue", "amount_count")),
    }
    has_orders = F.col("order_count") > 0
    return grand_total.select(
        [
            F.when(has_orders, expr).otherwise("N/A").alias(name)
            for name, expr in tile_exprs.items()
        ]
    )


def get_follow_up_orders(orders: DataFrame) -> DataFrame:
    """Return orders that failed payment or were cancelled, with a flag for each condition."""
    return orders.filter(is_failed() | is_cancelled()).select(
        "order_id",
        "city",
        F.col("total_amount").alias("order_value"),
        "payment_status",
        "order_status",
        is_failed().alias("is_failed"),
        is_cancelled().alias("is_cancelled"),
    )


def _metric_struct(metric: str, kpi_col: str, is_shown: Column) -> Column:
    return F.struct(
        F.lit(metric).alias("metric"),
        F.col(kpi_col).cast("double").alias("metric_value"),
        is_shown.alias("is_shown"),
    )
