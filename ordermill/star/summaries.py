"""Materialized fact aggregates: the city snapshot, the per-batch log and the daily summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.kpis import compute_city_kpis, compute_kpis_per_batch
from ordermill.functions.measures import (
    TOTAL_COLUMNS,
    TOTALS_DDL,
    order_total_aggregates,
    sum_columns,
)
from ordermill.functions.times import order_date
from ordermill.operators.dedup import filter_new_rows, in_batch_offset_range
from ordermill.schema import FACT_ORDERS, KPI_CITY, KPI_LOG, TableSpec
from ordermill.session import cached, checkpointed, shuffle_partitions
from ordermill.sources.warehouse import Warehouse

# Changes to the summary are numbered sequentially. first_change identifies the last rebuild,
# last_change identifies the row's latest update, and new_orders counts orders since the rebuild.
DAILY_KPIS = TableSpec(
    "daily_kpis",
    f"order_date DATE, city STRING, {TOTALS_DDL}, units BIGINT, new_orders BIGINT, "
    "first_change BIGINT, last_change BIGINT",
    key=("order_date", "city"),
    partition_by=("order_date",),
)
# Tracks the message offsets aggregated by each change.
SUMMARISED_MESSAGES = TableSpec(
    "summarised_messages", "msg_offset BIGINT, change BIGINT", sort_by=("msg_offset",)
)

_SUMMARISED_FIELDS = (
    "order_timestamp",
    "city",
    "quantity",
    "total_amount",
    "payment_status",
    "order_status",
)


def refresh_city_kpis(warehouse: Warehouse) -> None:
    """Overwrite the city snapshot with KPIs computed from the full fact table."""
    warehouse[KPI_CITY].replace(compute_city_kpis(warehouse[FACT_ORDERS].read()))


def rebuild_kpi_log(warehouse: Warehouse) -> None:
    """Overwrite the KPI log with the city KPIs of each batch in the fact table."""
    warehouse[KPI_LOG].replace(compute_kpis_per_batch(warehouse[FACT_ORDERS].read()))


def rebuild_daily_kpis(warehouse: Warehouse) -> None:
    """Overwrite the daily summary with all facts aggregated by order date and city."""
    facts = warehouse[FACT_ORDERS].read()
    change_id = _recover_committed_changes(warehouse).stop
    facts_with_offset = facts.filter(F.col("msg_offset").isNotNull())
    warehouse[SUMMARISED_MESSAGES].append(
        facts_with_offset.withColumn("change", F.lit(change_id))
    )
    totals = _daily_totals(facts).withColumn("new_orders", F.lit(0))
    warehouse[DAILY_KPIS].replace(
        _repartition_by_date(_with_change_range(totals, change_id, change_id))
    )


def add_to_daily_kpis(warehouse: Warehouse, clean: DataFrame) -> None:
    """Merge a backlog of clean messages into the daily summary, upserting only affected rows.

    The summary is initialized from the facts on first use. Processed offsets are tracked, so
    backlogs may be replayed, overlap or arrive out of order.
    """
    summary_table = warehouse[DAILY_KPIS]
    offsets_table = warehouse[SUMMARISED_MESSAGES]
    if not summary_table.exists():
        rebuild_daily_kpis(warehouse)
    changes = _recover_committed_changes(warehouse)
    with cached(clean.select("msg_offset", *_SUMMARISED_FIELDS)) as backlog:
        is_processed = in_batch_offset_range(backlog) & (
            F.col("change") >= changes.start
        )
        unprocessed = filter_new_rows(
            backlog, offsets_table.read().filter(is_processed), ["msg_offset"]
        )
        new_totals = checkpointed(
            _daily_totals(unprocessed).withColumn("new_orders", F.col("order_count"))
        )
        offsets_table.append(unprocessed.withColumn("change", F.lit(changes.stop)))
    merged = (
        summary_table.read(matching=new_totals.select(*DAILY_KPIS.key))
        .unionByName(new_totals, allowMissingColumns=True)
        .groupBy(*DAILY_KPIS.key)
        .agg(*sum_columns(*TOTAL_COLUMNS, "units", "new_orders"))
    )
    summary_table.upsert(
        _repartition_by_date(_with_change_range(merged, changes.start, changes.stop))
    )


def _recover_committed_changes(warehouse: Warehouse) -> range:
    """Roll back offsets tracked for uncommitted changes and return the committed change range."""
    bounds = F.zeroifnull(F.max("first_change")), F.zeroifnull(F.max("last_change"))
    first, last = warehouse[DAILY_KPIS].read().agg(*bounds).first()
    offsets_table = warehouse[SUMMARISED_MESSAGES]
    is_committed = F.col("change") <= last
    if not offsets_table.read().filter(~is_committed).isEmpty():
        offsets_table.rewrite(lambda messages: messages.filter(is_committed))
    return range(first, last + 1)


def _daily_totals(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy(order_date(), "city")
    return grouped.agg(*order_total_aggregates(), F.sum("quantity").alias("units"))


def _with_change_range(totals: DataFrame, first: int, last: int) -> DataFrame:
    return totals.withColumns(
        {"first_change": F.lit(first), "last_change": F.lit(last)}
    )


def _repartition_by_date(totals: DataFrame) -> DataFrame:
    return totals.repartition(shuffle_partitions(totals.sparkSession), "order_date")
