"""Streaming aggregations over event-time windows, based on the order timestamp.

All jobs except ``start_closed_minutes`` run without a watermark, so late orders are always
included. Spark keeps the running totals in state and emits the rows each batch updates. Those
rows are upserted, which makes replays idempotent.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.analytics.kpis import compute_kpi_trend
from ordermill.functions.measures import is_failed, count_and_revenue_aggregates
from ordermill.functions.times import HOUR, MINUTE, to_interval_string, period_start
from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.schema import KPI_DDL, TableSpec, day_of
from ordermill.session import cached
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Batch,
    start_job,
    parse_timestamped_orders,
)

MINUTE_KPIS = TableSpec(
    "minute_kpis",
    f"minute_start TIMESTAMP, city STRING, order_count BIGINT, {KPI_DDL}",
    key=("minute_start", "city"),
)
CLOSED_MINUTES = TableSpec(
    "closed_minutes", "minute_start TIMESTAMP, order_count BIGINT, revenue DOUBLE"
)
PAYMENT_ALERTS = TableSpec(
    "payment_alerts",
    "window_start TIMESTAMP, payment_type STRING, order_count BIGINT, failed_payments BIGINT, "
    "failed_rate DOUBLE, is_alert BOOLEAN",
    key=("window_start", "payment_type"),
)
HOURLY_DEMAND = TableSpec(
    "hourly_demand",
    "hour_start TIMESTAMP, product_id STRING, units BIGINT, order_count BIGINT",
    key=("hour_start", "product_id"),
    partition_by=("day",),
    derived=(day_of("hour_start"),),
)
TRENDING_PRODUCTS = TableSpec(
    "trending_products",
    "hour_start TIMESTAMP, position INT, product_id STRING, units BIGINT, order_count BIGINT",
    key=("hour_start",),
)


def start_minute_kpis(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain KPIs per minute and city, updating past minutes when late orders arrive."""
    trend = compute_kpi_trend(
        filter_clean_messages(parse_messages(messages)), MINUTE, by=["city"]
    )
    minute_kpis = trend.withColumnRenamed("bucket_start", "minute_start")
    return _start_upsert_job(MINUTE_KPIS, minute_kpis, warehouse, every)


def start_closed_minutes(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    wait: timedelta = HOUR,
) -> StreamingQuery:
    """Publish each one-minute window once, after the watermark passes its end.

    ``wait`` is the watermark delay. Late orders for an already published window are dropped.
    """
    minute_totals = (
        parse_timestamped_orders(messages)
        .withWatermark("order_ts", to_interval_string(wait))
        .groupBy(F.window("order_ts", to_interval_string(MINUTE)))
        .agg(*count_and_revenue_aggregates())
        .withColumn("minute_start", F.col("window.start"))
    )
    return start_job(
        CLOSED_MINUTES.name, minute_totals, warehouse, _publish_minutes, every
    )


def start_payment_alerts(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    min_orders: int = 10,
    alert_rate: float = 0.25,
) -> StreamingQuery:
    """Monitor the failure rate per payment type over one-hour windows sliding every 15 minutes.

    A window alerts with at least ``min_orders`` orders and a failure rate of ``alert_rate`` or more.
    """
    failed_rate = F.col("failed_payments") / F.col("order_count")
    alert_columns = {
        "window_start": F.col("window.start"),
        "failed_rate": failed_rate,
        "is_alert": (F.col("order_count") >= min_orders) & (failed_rate >= alert_rate),
    }
    windows = (
        parse_timestamped_orders(messages)
        .groupBy(
            F.window(
                "order_ts", to_interval_string(HOUR), to_interval_string(HOUR / 4)
            ),
            "payment_type",
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_failed()).alias("failed_payments"),
        )
        .withColumns(alert_columns)
    )
    return _start_upsert_job(PAYMENT_ALERTS, windows, warehouse, every)


def start_trending_products(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    top: int = 5,
) -> StreamingQuery:
    """Maintain the ``top`` products by units for each hour, breaking ties by lowest product id.

    A negative quantity can drop a product out of the ranking, so demand is stored for all
    products and used to re-rank each hour affected by a batch.
    """
    demand = (
        parse_timestamped_orders(messages)
        .groupBy(period_start("order_ts", HOUR).alias("hour_start"), "product_id")
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("order_count"))
    )
    process_batch = partial(_update_trending_products, top=top)
    return start_job(
        TRENDING_PRODUCTS.name, demand, warehouse, process_batch, every, "update"
    )


def _start_upsert_job(
    spec: TableSpec, updates: DataFrame, warehouse: Warehouse, every: timedelta | None
) -> StreamingQuery:
    def upsert(target: Warehouse, batch: Batch) -> None:
        target[spec].upsert(batch.rows)

    return start_job(spec.name, updates, warehouse, upsert, every, "update")


def _publish_minutes(warehouse: Warehouse, batch: Batch) -> None:
    # Spark commits a batch's state only if the batch is fully consumed, even on a replay.
    with cached(batch.rows) as closed_windows:
        if closed_windows.count():
            warehouse[CLOSED_MINUTES].append(closed_windows, batch.label)


def _update_trending_products(warehouse: Warehouse, batch: Batch, top: int) -> None:
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("units"), "product_id"
    )
    with cached(batch.rows) as updates:
        warehouse[HOURLY_DEMAND].upsert(updates)
        demand = warehouse[HOURLY_DEMAND].read(
            matching=updates.select("hour_start").distinct()
        )
        ranked = demand.withColumn("position", F.row_number().over(rank_window))
        warehouse[TRENDING_PRODUCTS].upsert(ranked.filter(F.col("position") <= top))
