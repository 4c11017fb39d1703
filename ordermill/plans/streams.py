"""Queries that run a streaming job over the stored messages and return its output tables."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.measures import order_kpis
from ordermill.functions.money import TOTAL_DECIMAL_TYPE, money_sum, to_double_or_zero
from ordermill.ingest.landing import compute_landing_totals
from ordermill.lifecycle.totals import LIVE_KPIS
from ordermill.plans.inputs import stored_topic, create_working_copy
from ordermill.schema import (
    ARCHIVED_ORDERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_FIELDS,
    FACT_ORDERS,
    KPI_CITY,
    KPI_LOG,
    ORDER_FIELDS,
    ORDERS_LIVE,
    STAR_TABLES,
    TableSpec,
)
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming import (
    customers,
    cycle,
    drill,
    loaders,
    recent,
    retries,
    windows,
)
from ordermill.streaming.runner import AVAILABLE_NOW, run_in_batches


def star_schema_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the messages into facts, five dimensions and a KPI log, and summarise each table."""
    warehouse = _run_stream_job(loaders.start_star_schema, spark, data_dir)
    revenue_exprs = {
        FACT_ORDERS: money_sum("total_amount"),
        KPI_LOG: F.sum(F.col("revenue").cast(TOTAL_DECIMAL_TYPE)),
    }

    def summarise_table(spec: TableSpec) -> DataFrame:
        row_count = (
            F.zeroifnull(F.sum("order_count")) if spec == KPI_LOG else F.count("*")
        )
        df = warehouse[spec].read()
        return df.agg(
            F.lit(spec.name).alias("table_name"),
            row_count.alias("row_count"),
            F.lit(revenue_exprs.get(spec)).cast("double").alias("revenue"),
        )

    return reduce(DataFrame.union, map(summarise_table, STAR_TABLES))


def star_schema_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject a failure between two star schema writes, restart the load, and return the facts."""
    warehouse = drill.run_recovery_drill(stored_topic(data_dir).read(spark))
    return warehouse[FACT_ORDERS].read().select("msg_offset", *FACT_FIELDS)


def refresh_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle of ingest, KPI refresh and archiving, and return the city snapshot."""
    warehouse = create_working_copy(
        spark, data_dir, ORDERS_LIVE, FACT_ORDERS, DIM_CUSTOMERS, DIM_PRODUCTS
    )
    cycle.run_cycle(stored_topic(data_dir).stream(spark), warehouse)
    return warehouse[KPI_CITY].read()


def live_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each order's first arrival in the hot table, deduplicating with no time limit."""
    return _select_landed_columns(
        _run_stream_job(loaders.start_live_orders, spark, data_dir)[ORDERS_LIVE].read()
    )


def landing_report_stream(
    spark: SparkSession, data_dir: str, batches: int = 2
) -> DataFrame:
    """Land the messages in batches, and return the total stored, skipped and rejected counts."""
    warehouse = create_working_copy(spark, data_dir, ORDERS_LIVE, ARCHIVED_ORDERS)
    backlog = stored_topic(data_dir).read(spark)
    run_in_batches(loaders.start_live_orders, backlog, warehouse, batches)
    return compute_landing_totals(warehouse)


def time_limited_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land orders, deduplicating by order ID only within one hour of event time."""
    warehouse = _run_stream_job(recent.start_time_limited_landing, spark, data_dir)
    return _select_landed_columns(warehouse[recent.LANDED_ORDERS].read())


def live_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain all-time dashboard KPIs, overall and per city, as orders land."""
    totals = _run_stream_job(loaders.start_live_kpis, spark, data_dir)[LIVE_KPIS].read()
    return totals.select("scope", "city", *order_kpis())


def minute_kpi_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain KPIs per minute and city, updating past windows for late-arriving orders."""
    return _run_stream_job(windows.start_minute_kpis, spark, data_dir)[
        windows.MINUTE_KPIS
    ].read()


def closed_minute_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each minute's order count and revenue once, allowing one hour for late orders."""
    return _run_stream_job(windows.start_closed_minutes, spark, data_dir)[
        windows.CLOSED_MINUTES
    ].read()


def payment_failure_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each payment type's failure rate over a one-hour sliding window, and flag outages."""
    return _run_stream_job(windows.start_payment_alerts, spark, data_dir)[
        windows.PAYMENT_ALERTS
    ].read()


def trending_products_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top five products by demand for each hour."""
    warehouse = _run_stream_job(windows.start_trending_products, spark, data_dir)
    return warehouse[windows.TRENDING_PRODUCTS].read()


def payment_retry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed payment with a successful reorder within one hour, if any."""
    return _run_stream_job(retries.start_payment_retries, spark, data_dir)[
        retries.PAYMENT_RETRIES
    ].read()


def customer_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's orders into sessions with a 30-minute inactivity gap."""
    warehouse = _run_stream_job(customers.start_customer_sessions, spark, data_dir)
    return customers.read_merged_sessions(warehouse).withColumn(
        "spend", to_double_or_zero(F.col("spend"))
    )


def customer_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running profile for each customer, initialised from the fact table."""
    warehouse = _run_stream_job(
        customers.start_customer_profiles, spark, data_dir, FACT_ORDERS
    )
    profiles = warehouse[customers.CUSTOMER_PROFILES].read().drop("last_arrival")
    return profiles.withColumn("spend", to_double_or_zero(F.col("spend")))


def _run_stream_job(
    start: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    *copies: TableSpec
) -> Warehouse:
    """Stream the full backlog into a new warehouse seeded with ``copies``, and return it."""
    warehouse = create_working_copy(spark, data_dir, *copies)
    start(
        stored_topic(data_dir).stream(spark), warehouse, AVAILABLE_NOW
    ).awaitTermination()
    return warehouse


def _select_landed_columns(orders: DataFrame) -> DataFrame:
    payload_bytes = F.octet_length("raw_json").alias("payload_bytes")
    return orders.select(*ORDER_FIELDS, "msg_offset", payload_bytes)
