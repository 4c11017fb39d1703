"""Ingestion monitoring reports: message outcomes, skipped duplicates and arrival lag."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    period_start,
    filter_valid_order_times,
)
from ordermill.ingest.parsing import filter_clean_messages, filter_storable_messages
from ordermill.operators.ranks import ceiling_rank, values_at_ranks
from ordermill.operators.skew import lookup_join
from ordermill.schema import ORDER_FIELDS
from ordermill.session import checkpointed


def count_outcomes_by_hour(parsed: DataFrame) -> DataFrame:
    """Count stored, duplicate and rejected messages per arrival hour.

    Counts assume an initially empty hot table. ``consumed_so_far`` is the running total of
    non-rejected messages, computed with a window over one row per hour.
    """
    arrivals = parsed.select(
        "order_id",
        "arrival",
        period_start("arrived_at", HOUR).alias("hour"),
        F.col("order_id").isNotNull().alias("is_storable"),
    )
    # Grouping sets compute each order's first arrival hour and the hourly counts in one pass.
    groups = arrivals.groupingSets([["order_id"], ["hour"]], "order_id", "hour").agg(
        F.min_by("hour", "arrival").alias("arrival_hour"),
        (F.count_if("is_storable") * F.grouping("order_id")).alias("storable"),
        (F.count_if(~F.col("is_storable")) * F.grouping("order_id")).alias("rejected"),
    )
    hourly_counts = groups.groupBy("arrival_hour").agg(
        F.count("order_id").alias("stored_count"),
        F.sum("storable").alias("storable"),
        F.sum("rejected").alias("rejected_count"),
    )
    return hourly_counts.select(
        "arrival_hour",
        "stored_count",
        (F.col("storable") - F.col("stored_count")).alias("duplicate_count"),
        "rejected_count",
        F.sum("storable").over(Window.orderBy("arrival_hour")).alias("consumed_so_far"),
    )


def skipped_duplicates(parsed: DataFrame) -> DataFrame:
    """Return each duplicate message with the first message's offset and the fields that differ."""
    value_cols = sorted(set(ORDER_FIELDS) - {"order_id"})
    messages = filter_storable_messages(parsed)
    first_message = F.min_by(F.struct("msg_offset", *value_cols), "arrival")
    duplicated_orders = (
        messages.groupBy("order_id")
        .agg(F.count("*").alias("copies"), first_message.alias("first"))
        .filter("copies > 1")
        .selectExpr(
            "order_id",
            *(f"first.{n} AS first_{n}" for n in ("msg_offset", *value_cols)),
        )
    )
    changed_fields = (
        F.expr(f"if({name} <=> first_{name}, NULL, '{name}')") for name in value_cols
    )
    return (
        lookup_join(messages, checkpointed(duplicated_orders), "order_id")
        .filter(F.col("msg_offset") != F.col("first_msg_offset"))
        .select(
            "msg_offset",
            "order_id",
            F.col("first_msg_offset").alias("first_offset"),
            F.concat_ws(",", *changed_fields).alias("changed_fields"),
        )
    )


def compute_lag_by_hour(parsed: DataFrame, late_after: timedelta = MINUTE) -> DataFrame:
    """Compute exact order-to-arrival lag statistics for clean messages, per arrival hour."""
    lags = checkpointed(
        filter_valid_order_times(filter_clean_messages(parsed)).select(
            period_start("arrived_at", HOUR).alias("arrival_hour"),
            (F.unix_micros("arrived_at") - F.unix_micros("order_ts")).alias("lag"),
        )
    )
    counts = lags.groupBy("arrival_hour").agg(
        F.count("*").alias("message_count"),
        F.count_if(F.col("lag") > to_micros(late_after)).alias("late_count"),
        F.count_if(F.col("lag") < 0).alias("early_count"),
    )
    ranks = {
        "median_lag_us": ceiling_rank(1, 2),
        "p95_lag_us": ceiling_rank(95, 100),
        "max_lag_us": ceiling_rank(1, 1),
    }
    return counts.join(
        values_at_ranks(lags, ["arrival_hour"], "lag", ranks), "arrival_hour"
    )
