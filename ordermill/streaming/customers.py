"""Incremental customer profiles and sessionization.

These jobs use their target table as state. Each batch is pre-aggregated to a few rows per
customer, merged with those customers' existing rows, and upserted under the batch's label.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.measures import sum_columns
from ordermill.functions.money import TOTAL_DECIMAL_TYPE, money_sum
from ordermill.functions.times import to_micros, order_time, period_number, utc_date
from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.operators.dedup import in_batch_offset_range
from ordermill.schema import FACT_ORDERS, TableSpec, bucket_of, clustered_table_spec
from ordermill.session import cached
from ordermill.sources.topics import ARRIVAL
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import (
    DEFAULT_TRIGGER_INTERVAL,
    Batch,
    start_job,
    parse_timestamped_orders,
)

CUSTOMER_PROFILES = clustered_table_spec(
    "customer_id",
    "customer_profiles",
    f"customer_id STRING, order_count BIGINT, spend {TOTAL_DECIMAL_TYPE}, last_order_ts TIMESTAMP, "
    f"streamed_tier STRING, last_arrival {ARRIVAL}",
    key=("customer_id",),
)
# Message offsets of the facts used to bootstrap the profiles.
PROFILED_MESSAGES = TableSpec(
    "profiled_messages", "msg_offset BIGINT", sort_by=("msg_offset",)
)
# Stored sessions are split at UTC midnight, so a batch touches only its own day partitions even
# for a continuously active account. ``read_merged_sessions`` merges the segments.
CUSTOMER_SESSIONS = TableSpec(
    "customer_sessions",
    "customer_id STRING, session_start TIMESTAMP, session_end TIMESTAMP, order_count BIGINT, "
    f"spend {TOTAL_DECIMAL_TYPE}, day DATE",
    key=("customer_id", "day"),
    partition_by=("day",),
    sort_by=("bucket",),
    derived=(bucket_of("customer_id"),),
)
SESSION_GAP = timedelta(minutes=30)


def start_customer_profiles(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain each customer's order count, spend, last order time and latest streamed tier.

    The first run bootstraps the profiles from the fact table. Streamed messages already covered
    by the bootstrap update only the tier, so they are not double-counted.
    """
    profiles_table = warehouse[CUSTOMER_PROFILES]
    if not profiles_table.exists():
        facts = warehouse[FACT_ORDERS].read()
        warehouse[PROFILED_MESSAGES].replace(
            facts.filter(F.col("msg_offset").isNotNull())
        )
        null_stream_columns = {
            "loyalty_tier": F.lit(None),
            "arrival": F.lit(None).cast(ARRIVAL),
        }
        profiles_table.replace(
            _aggregate_profiles(
                facts.withColumns(null_stream_columns), is_new=F.lit(True)
            )
        )
    clean = filter_clean_messages(parse_messages(messages)).select(
        "customer_id",
        "order_timestamp",
        "total_amount",
        "loyalty_tier",
        "msg_offset",
        "arrival",
    )
    return start_job(CUSTOMER_PROFILES.name, clean, warehouse, _update_profiles, every)


def start_customer_sessions(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Maintain each customer's sessions: sequences of orders at most ``gap`` apart.

    Late orders are always included and may merge two existing sessions.
    """
    orders = parse_timestamped_orders(messages).select(
        "customer_id", "order_ts", "total_amount"
    )
    process_batch = partial(_update_sessions, gap=gap)
    return start_job(CUSTOMER_SESSIONS.name, orders, warehouse, process_batch, every)


def read_merged_sessions(
    warehouse: Warehouse, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Read the stored sessions, merging each session that spans midnight into one row."""
    segments = warehouse[CUSTOMER_SESSIONS].read()
    padded_start = F.timestamp_micros(F.unix_micros("session_start") - to_micros(gap))
    padded_end = F.timestamp_micros(F.unix_micros("session_end") + to_micros(gap))
    may_span_midnight = utc_date(padded_start) != utc_date(padded_end)
    merged = _merge_sessions(segments.filter(may_span_midnight), ["customer_id"], gap)
    return merged.unionByName(segments.filter(~may_span_midnight).drop("day"))


def _aggregate_profiles(orders: DataFrame, is_new: Column) -> DataFrame:
    new_amounts = orders.withColumn(
        "total_amount", F.when(is_new, F.col("total_amount"))
    )
    return new_amounts.groupBy("customer_id").agg(
        F.count_if(is_new).alias("order_count"),
        money_sum("total_amount").alias("spend"),
        F.max(order_time()).alias("last_order_ts"),
        F.max_by("loyalty_tier", "arrival").alias("streamed_tier"),
        F.max("arrival").alias("last_arrival"),
    )


def _update_profiles(warehouse: Warehouse, batch: Batch) -> None:
    table = warehouse[CUSTOMER_PROFILES]
    with cached(batch.rows) as orders:
        profiled = (
            warehouse[PROFILED_MESSAGES]
            .read()
            .filter(in_batch_offset_range(orders))
            .distinct()
        )
        flagged = orders.join(
            profiled.withColumn("is_profiled", F.lit(True)), "msg_offset", "left"
        )
        batch_profiles = _aggregate_profiles(flagged, is_new=F.isnull("is_profiled"))
        combined = table.read(matching=orders.select("customer_id")).unionByName(
            batch_profiles
        )
        merged = combined.groupBy("customer_id").agg(
            *sum_columns("order_count", "spend"),
            F.max("last_order_ts").alias("last_order_ts"),
            F.max_by("streamed_tier", "last_arrival").alias("streamed_tier"),
            F.max("last_arrival").alias("last_arrival"),
        )
        table.upsert(merged, batch.label)


def _update_sessions(warehouse: Warehouse, batch: Batch, gap: timedelta) -> None:
    # Orders in the same gap-sized time slot always share a session. Pre-aggregating them reduces
    # even a hot key to one row per slot per day.
    table = warehouse[CUSTOMER_SESSIONS]
    key = CUSTOMER_SESSIONS.key
    orders = batch.rows.withColumn("day", utc_date("order_ts"))
    slot_totals = orders.groupBy(
        *key, period_number("order_ts", gap).alias("slot")
    ).agg(
        F.min("order_ts").alias("session_start"),
        F.max("order_ts").alias("session_end"),
        F.count("*").alias("order_count"),
        money_sum("total_amount").alias("spend"),
    )
    with cached(slot_totals.drop("slot")) as new_segments:
        existing = table.read(matching=new_segments.select(*key))
        table.upsert(
            _merge_sessions(existing.unionByName(new_segments), key, gap), batch.label
        )


def _merge_sessions(
    segments: DataFrame, key: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge session segments with the same ``key`` that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*key).orderBy("session_start")
    max_prior_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.unix_micros("session_start") - F.unix_micros(
        max_prior_end
    ) > to_micros(gap)
    return (
        segments.withColumn("is_break", is_new_session)
        .withColumn("session", F.count_if("is_break").over(window))
        .groupBy(*key, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sum_columns("order_count", "spend"),
        )
        .drop("session")
    )
