"""Match failed payments to successful retries to distinguish recovered sales from lost ones.

A stream-stream join would pair every failure with every success for a hot key, and would drop
late orders. Instead, orders are persisted, and each batch rematches only the failures it can
affect, in a single ordered pass.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.measures import is_failed
from ordermill.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    to_micros,
    order_time,
    period_start,
)
from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.operators.dedup import first_per_key, filter_new_rows
from ordermill.operators.running import (
    min_after,
    hot_key_minute_blocks,
    with_running_aggregates,
)
from ordermill.schema import TableSpec, bucket_of, day_of
from ordermill.session import cached
from ordermill.sources.topics import ARRIVAL
from ordermill.sources.warehouse import Warehouse
from ordermill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, Batch, start_job

# The first clean message per order. slot is the start of its time bucket, one retry window long.
PAYMENT_ATTEMPTS = TableSpec(
    "payment_attempts",
    "order_id STRING, customer_id STRING, product_id STRING, payment_status STRING, "
    f"order_ts TIMESTAMP, slot TIMESTAMP, arrival {ARRIVAL}",
    partition_by=("day",),
    sort_by=("bucket",),
    derived=(bucket_of("order_id"), day_of("slot")),
)
PAYMENT_RETRIES = TableSpec(
    "payment_retries",
    "order_id STRING, customer_id STRING, product_id STRING, retry_order_id STRING, "
    "wait_seconds DOUBLE",
    key=("order_id",),
)

_PURCHASE_KEY = ("customer_id", "product_id")


def start_payment_retries(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
    within: timedelta = HOUR,
) -> StreamingQuery:
    """Maintain one row per failed order with its matching retry, regardless of arrival order."""
    attempts = filter_clean_messages(parse_messages(messages)).select(
        "order_id",
        *_PURCHASE_KEY,
        "payment_status",
        order_time().alias("order_ts"),
        "arrival",
    )
    process_batch = partial(_update_retries, within=within)
    return start_job(PAYMENT_RETRIES.name, attempts, warehouse, process_batch, every)


def match_retries(attempts: DataFrame, within: timedelta = HOUR) -> DataFrame:
    """Return failed attempts with ``retry_order_id`` and ``wait_seconds``, both null if unmatched.

    The retry is the earliest success for the same customer and product that is strictly later
    than the failure, by at most ``within``. Ties are broken by earliest arrival.
    """
    is_success = F.col("payment_status") == "success"
    # Successes sort before failures with the same timestamp, so they cannot match as their retries.
    with_next_success = with_running_aggregates(
        attempts.filter(F.col("order_ts").isNotNull()).withColumn(
            "is_failed", is_failed()
        ),
        keys=_PURCHASE_KEY,
        order=["order_ts", "is_failed"],
        block=hot_key_minute_blocks(attempts, "customer_id", "order_ts"),
        retry=min_after(
            F.when(is_success, F.struct("order_ts", "arrival", "order_id"))
        ),
    )
    wait_micros = F.unix_micros("retry.order_ts") - F.unix_micros("order_ts")
    is_within_window = wait_micros <= to_micros(within)
    return with_next_success.filter("is_failed").select(
        *attempts.columns,
        F.when(is_within_window, F.col("retry.order_id")).alias("retry_order_id"),
        F.when(is_within_window, wait_micros / MICROS_PER_SECOND).alias("wait_seconds"),
    )


def _update_retries(warehouse: Warehouse, batch: Batch, within: timedelta) -> None:
    attempts_table = warehouse[PAYMENT_ATTEMPTS]
    deduplicated = first_per_key(batch.rows, "order_id", "arrival")
    with cached(
        deduplicated.withColumn("slot", period_start("order_ts", within))
    ) as incoming:
        existing = attempts_table.read(near=incoming.select("order_id"))
        attempts_table.append(
            filter_new_rows(incoming, existing, ["order_id"]), batch.label
        )

        def get_adjacent_slots(lookahead: int) -> DataFrame:
            starts = (
                F.unix_micros("slot") + n * to_micros(within)
                for n in range(-1, lookahead + 1)
            )
            slots = F.array(*map(F.timestamp_micros, starts))
            return incoming.select(
                *_PURCHASE_KEY, F.explode(slots).alias("slot")
            ).distinct()

        # An order can affect failures in its own slot and the previous one. Their retries fall in
        # those two slots or the next.
        with cached(attempts_table.read(matching=get_adjacent_slots(1))) as candidates:
            affected = match_retries(candidates, within).join(
                get_adjacent_slots(0), [*_PURCHASE_KEY, "slot"], "left_semi"
            )
            warehouse[PAYMENT_RETRIES].upsert(affected, batch.label)
