"""Purge fully archived orders from the hot table."""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.lifecycle.history import read_archived_history, get_earliest_copies
from ordermill.schema import ORDER_FIELDS, ORDERS_LIVE, RETIRED_ORDER_IDS
from ordermill.session import cached
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def with_keep_reasons(live_orders: DataFrame, archived_orders: DataFrame) -> DataFrame:
    """Add ``keep_reason``: why a hot order cannot be restored losslessly, or null if it can.

    The first matching reason applies: ``not_archived``, ``differs`` (from its earliest archived
    copy) or ``extra_content`` (``raw_json`` is not an object or has keys outside the order schema).
    """
    earliest_copies = get_earliest_copies(
        archived_orders.select(*ORDER_FIELDS, "archived_at")
    )
    copies = earliest_copies.select(
        "order_id", "archived_at", F.struct(*ORDER_FIELDS).alias("copy")
    )
    matches_archive = F.expr(
        " AND ".join(f"{name} <=> copy.{name}" for name in ORDER_FIELDS)
    )
    extra_keys = F.array_except(
        F.json_object_keys("raw_json"), F.lit(list(ORDER_FIELDS))
    )
    reason = (
        F.when(F.isnull("copy"), "not_archived")
        .when(~matches_archive, "differs")
        .when(~F.array_size(extra_keys).eqNullSafe(0), "extra_content")
    )
    return (
        live_orders.join(copies, "order_id", "left")
        .withColumn("keep_reason", reason)
        .drop("copy")
    )


def purge_archived(warehouse: Warehouse) -> int:
    """Delete hot orders with a null ``keep_reason``, and return the number deleted.

    The hot table is updated last, atomically, so an interrupted purge loses no data and a rerun
    completes it.
    """
    deleted_count = 0

    def retire_verified_orders(live_orders: DataFrame) -> DataFrame:
        nonlocal deleted_count
        verified = with_keep_reasons(
            live_orders, read_archived_history(warehouse)
        ).filter("keep_reason IS NULL")
        with cached(verified.select("order_id", "archived_at")) as retired_ids:
            deleted_count, label = retired_ids.count(), f"purge-{uuid.uuid4()}"
            warehouse[RETIRED_ORDER_IDS].append(retired_ids, label)
        return live_orders.join(
            warehouse[RETIRED_ORDER_IDS].read_write(label), "order_id", "left_anti"
        )

    warehouse[ORDERS_LIVE].rewrite(retire_verified_orders)
    log.info("Deleted %d archived orders from the hot table", deleted_count)
    return deleted_count
