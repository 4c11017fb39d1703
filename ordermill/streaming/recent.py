"""Order landing with TTL-based deduplication, which keeps the cost per batch bounded.

The hot table deduplicates against all stored ids. This job checks only a small state table of
recent ids. The trade-off is that a duplicate arriving after the TTL (``memory``) is written again.

Expiry uses an event-time clock: the running maximum of order time in arrival order. A message is
dropped only if its id was last seen at most ``memory`` ago by that clock. Late orders and orders
without a valid timestamp are therefore retained, and results do not depend on batch boundaries.
``dropDuplicatesWithinWatermark`` would drop late orders and keep an arbitrary duplicate.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import HOUR, to_micros, order_time
from ordermill.ingest.landing import to_hot_rows
from ordermill.ingest.parsing import parse_messages
from ordermill.operators.running import (
    with_range_buckets,
    max_before,
    sum_before,
    with_running_aggregates,
)
from ordermill.schema import ORDERS_LIVE, TableSpec
from ordermill.session import cached, checkpointed
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, Batch, start_job

LANDED_ORDERS = TableSpec("landed_orders", f"{ORDERS_LIVE.ddl}, arrived_at TIMESTAMP")
# seen_at is null until the first order with a valid timestamp arrives.
RECENT_ORDER_IDS = TableSpec("recent_order_ids", "order_id STRING, seen_at TIMESTAMP")


def start_time_limited_landing(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    memory: timedelta = HOUR,
) -> StreamingQuery:
    """Land storable messages, deduplicating order ids with an event-time TTL of ``memory``."""
    process_batch = partial(_deduplicate_and_land, memory=to_micros(memory))
    orders = to_hot_rows(parse_messages(messages))
    return start_job(LANDED_ORDERS.name, orders, warehouse, process_batch, every)


def _deduplicate_and_land(warehouse: Warehouse, batch: Batch, memory: int) -> None:
    state_table = warehouse[RECENT_ORDER_IDS]
    seen_ids = state_table.read().select(
        "order_id", F.unix_micros("seen_at").alias("time")
    )
    with cached(batch.rows) as orders:
        events = _with_event_time_clock(seen_ids, orders)
        aggregates = {
            "before": sum_before(F.lit(1)),
            "last_seen": max_before(F.col("clock")),
        }
        with_history = with_running_aggregates(
            events, ["order_id"], ["arrival"], F.col("range"), **aggregates
        )
        is_new = (F.col("before") == 0) | (F.col("clock") - F.col("last_seen") > memory)
        deduplicated = orders.join(
            with_history.filter(is_new), "msg_offset", "left_semi"
        )
        warehouse[LANDED_ORDERS].append(deduplicated, batch.label)

    max_clock = events.agg(F.max("clock")).first()[0]
    unexpired = (
        events
        if max_clock is None
        else events.filter(F.col("clock") >= max_clock - memory)
    )
    seen_at = F.timestamp_micros(F.max("clock")).alias("seen_at")
    state_table.replace(unexpired.groupBy("order_id").agg(seen_at), batch.label)


def _with_event_time_clock(seen_ids: DataFrame, orders: DataFrame) -> DataFrame:
    """Union seen ids with new arrivals and add ``clock``, ordering by ``range`` and ``arrival``.

    Rows that precede the first valid order timestamp are backfilled with that timestamp.
    """
    # Cap event time at arrival time, or one bad future timestamp would expire all state.
    event_time = F.unix_micros(
        F.when(order_time().isNotNull(), F.least(order_time(), "arrived_at"))
    )
    arrivals = orders.select(
        "order_id", "msg_offset", "arrival", event_time.alias("time")
    )
    bucketed = with_range_buckets(arrivals, ["arrival"])
    previous_clock = seen_ids.agg(F.max("time")).first()[0]
    events = checkpointed(
        with_running_aggregates(
            bucketed, [], ["arrival"], F.col("range"), clock=max_before(F.col("time"))
        )
        .withColumn("clock", F.greatest("clock", "time", F.lit(previous_clock)))
        .unionByName(
            seen_ids.select(
                "order_id", F.col("time").alias("clock"), F.lit(-1).alias("range")
            ),
            allowMissingColumns=True,
        )
    )
    min_clock = events.agg(F.min("clock")).first()[0]
    return events.withColumn("clock", F.coalesce("clock", F.lit(min_clock)))
