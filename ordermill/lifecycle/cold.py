"""The cold archive: one JSON record per order, partitioned by order date."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum
from ordermill.functions.times import is_in_dates, order_date, order_time
from ordermill.lifecycle.manifest import MANIFEST, describe_archives, record_archives
from ordermill.lifecycle.sizing import HOT_LIMIT_MB, MIB, compute_size_by_date
from ordermill.lifecycle.snapshots import SNAPSHOTS, ArchiveMismatch
from ordermill.operators.dedup import first_per_key, row_digest
from ordermill.schema import (
    ARCHIVED_ORDERS,
    ORDER_FIELDS,
    ORDERS_LIVE,
    RETIRED_ORDER_IDS,
    TableSpec,
)
from ordermill.session import cached, run_concurrently
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COLD_ORDERS = TableSpec(
    "cold_orders",
    f"{SNAPSHOTS.ddl}, order_date DATE",
    partition_by=("order_date",),
    format="json",
)
COMPACTED_ARCHIVE = TableSpec(
    "compacted_archive",
    f"{ARCHIVED_ORDERS.ddl}, raw_json STRING, copies BIGINT, is_conflicting BOOLEAN, "
    "order_date DATE",
    partition_by=("order_date",),
    format="json",
)


def copy_to_cold(warehouse: Warehouse, archived_at: datetime) -> None:
    """Archive every hot order that is not in the cold archive yet. The hot table is not changed."""
    live_orders = warehouse[ORDERS_LIVE].read(derived=True)
    cold_table = warehouse[COLD_ORDERS]
    unarchived = _find_unarchived_orders(live_orders, cold_table.read(), archived_at)
    cold_table.append(_rebalance_by_date(unarchived))
    warehouse[RETIRED_ORDER_IDS].append(unarchived)


def build_partition_report(archive: DataFrame) -> DataFrame:
    """Return the record count, revenue and order time range of each cold archive partition."""
    return archive.groupBy("order_date").agg(
        F.count("*").alias("record_count"),
        money_sum("total_amount").cast("double").alias("revenue"),
        F.min(order_time()).alias("min_order_ts"),
        F.max(order_time()).alias("max_order_ts"),
    )


def select_dates_to_move(
    live_orders: DataFrame, budget_mb: float, budget_share: float = 1.0
) -> list[str]:
    """Return the ISO dates of the oldest partitions that must move to meet the size budget.

    The budget is the smaller of ``budget_mb`` and ``budget_share`` of the table size. The newest
    partition is retained even if it alone exceeds the budget. Only one row per date is collected
    to the driver.
    """
    columns = (
        "unix_date(order_date)",
        "string(order_date) AS day",
        "retained_mb",
        "size_bytes",
    )
    partition_sizes = compute_size_by_date(live_orders).selectExpr(*columns).collect()
    budget_mb = min(
        budget_mb, budget_share * sum(row.size_bytes for row in partition_sizes) / MIB
    )
    older_partitions = sorted(row for row in partition_sizes if row.day)[:-1]
    return [row.day for row in older_partitions if row.retained_mb > budget_mb]


def move_to_cold(
    warehouse: Warehouse,
    archived_at: datetime,
    budget_mb: float = HOT_LIMIT_MB,
    budget_share: float = 1.0,
) -> list[str]:
    """Move the oldest partitions out of the hot table until it fits its budget; return their dates.

    Partitions are dropped last, atomically, after the archive has been read back and verified.
    Retained partitions are not modified. A failure before the drop leaves orders in both stores,
    and the next run completes the move without archiving them again. Orders without a valid
    timestamp stay in the hot table.
    """
    hot_table = warehouse[ORDERS_LIVE]
    dates = select_dates_to_move(hot_table.read(derived=True), budget_mb, budget_share)
    if dates:
        hot_table.drop_partitions(
            dates, lambda orders: _archive_dates(warehouse, orders, dates, archived_at)
        )
        log.info(
            "Moved %d order dates, up to %s, to the cold archive", len(dates), dates[-1]
        )
    return dates


def compact_archive(
    warehouse: Warehouse, snapshots: DataFrame, label: str = ""
) -> None:
    """Merge overlapping snapshots into the compacted archive, keeping each order's earliest copy.

    Each record also stores the number of ``copies`` and whether any of them conflicted.
    """
    table = warehouse[COMPACTED_ARCHIVE]
    digest = row_digest(ORDER_FIELDS)
    compacted = (
        table.read()
        .drop("order_date")
        .withColumnsRenamed(
            {"copies": "folded_copies", "is_conflicting": "was_conflicting"}
        )
    )
    copies = snapshots.unionByName(compacted, allowMissingColumns=True)
    is_conflicting = (F.min(digest) != F.max(digest)) | (
        F.count_if("was_conflicting") > 0
    )
    copy_count = F.sum(F.coalesce("folded_copies", F.lit(1))).alias("copies")
    deduplicated = first_per_key(
        copies,
        "order_id",
        "archived_at",
        copy_count,
        is_conflicting.alias("is_conflicting"),
    )
    table.replace(_rebalance_by_date(deduplicated.select("*", order_date())), label)
    verify_each_order_once(table.read(), copies)


def build_compaction_report(compacted: DataFrame) -> DataFrame:
    """Return per-date row counts before and after compaction, conflicts, and retained revenue."""
    return compacted.groupBy("order_date").agg(
        F.sum("copies").alias("rows_before"),
        F.count("*").alias("rows_after"),
        F.count_if("is_conflicting").alias("conflicting_orders"),
        money_sum("total_amount").cast("double").alias("revenue"),
    )


def verify_each_order_once(archive: DataFrame, source: DataFrame) -> None:
    """Raise ``ArchiveMismatch`` unless the archive has exactly one record per ``source`` order."""
    occurrences = archive.select("order_id", F.lit(1).alias("records")).union(
        source.select("order_id", F.lit(0))
    )
    record_counts = occurrences.groupBy("order_id").agg(
        F.sum("records").alias("records")
    )
    if mismatch_count := record_counts.filter("records != 1").count():
        raise ArchiveMismatch(
            f"{mismatch_count} orders are missing from the archive or repeated in it"
        )


def _archive_dates(
    warehouse: Warehouse, orders: DataFrame, dates: list[str], archived_at: datetime
) -> None:
    """Archive and verify the orders for ``dates``, then update the manifest and retired IDs."""

    def read_cold_partitions() -> DataFrame:
        df = (
            warehouse[COLD_ORDERS]
            .read()
            .filter(is_in_dates(F.col("order_date"), dates))
        )
        return df.select("order_id", "order_timestamp", "archived_at")

    unarchived = _find_unarchived_orders(orders, read_cold_partitions(), archived_at)
    warehouse[COLD_ORDERS].append(_rebalance_by_date(unarchived))
    with cached(read_cold_partitions()) as archived_orders:
        verify_each_order_once(archived_orders, orders)
        # An interrupted run may have archived some of these dates without updating the manifest.
        manifest = warehouse[MANIFEST].read()
        new_entries = describe_archives(archived_orders).join(
            manifest, "archived_at", "left_anti"
        )
        run_concurrently(
            warehouse.spark,
            lambda: record_archives(warehouse, new_entries),
            lambda: warehouse[RETIRED_ORDER_IDS].append(archived_orders),
        )


def _find_unarchived_orders(
    live_orders: DataFrame, archived_orders: DataFrame, archived_at: datetime
) -> DataFrame:
    unarchived = live_orders.join(
        archived_orders.select("order_id"), "order_id", "left_anti"
    )
    return unarchived.withColumn("archived_at", F.lit(archived_at))


def _rebalance_by_date(orders: DataFrame) -> DataFrame:
    """Rebalance rows by order date before writing. Spark splits skewed partitions."""
    return orders.hint("rebalance", "order_date")
