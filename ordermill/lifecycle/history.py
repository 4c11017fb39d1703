"""Read hot and archived orders as one table, and restore archived orders.

Snapshots overlap each other and the hot table. Deduplication keeps the earliest stored version of
each order, so archiving never changes reported metrics.
"""

import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.money import money_sum, safe_divide, to_double_or_zero
from ordermill.functions.times import order_date, filter_valid_order_times
from ordermill.lifecycle.cold import COLD_ORDERS, COMPACTED_ARCHIVE, compact_archive
from ordermill.lifecycle.manifest import MANIFEST, describe_archives
from ordermill.lifecycle.snapshots import list_snapshot_names, get_snapshot_table
from ordermill.operators.dedup import first_per_key
from ordermill.schema import (
    ARCHIVED_ORDERS,
    IMPORTED_ORDERS,
    ORDER_FIELDS,
    ORDERS_LIVE,
    RETIRED_ORDER_IDS,
    TableSpec,
)
from ordermill.session import checkpointed
from ordermill.sources.warehouse import Warehouse

# Tracks the snapshots merged into the compacted archive. Both tables use the same write label.
COMPACTED_SNAPSHOTS = TableSpec("folded_snapshots", MANIFEST.ddl)
ARCHIVE_TABLES = (
    ARCHIVED_ORDERS,
    IMPORTED_ORDERS,
    COLD_ORDERS,
    COMPACTED_ARCHIVE,
    COMPACTED_SNAPSHOTS,
)

# A copy imported from a file with no timestamp in its name sorts after all dated copies.
_UNDATED, _HOT = 2**63 - 2, 2**63 - 1


def has_archives(warehouse: Warehouse) -> bool:
    """Return whether anything has been archived or imported."""
    return any(warehouse[spec].exists() for spec in ARCHIVE_TABLES) or bool(
        list_snapshot_names(warehouse)
    )


def read_archived_copies(warehouse: Warehouse) -> DataFrame:
    """Read every order copy from snapshots, the cold archive and imported files."""
    tables = [
        warehouse[spec] for spec in (ARCHIVED_ORDERS, IMPORTED_ORDERS, COLD_ORDERS)
    ]
    tables += [
        get_snapshot_table(warehouse, name) for name in list_snapshot_names(warehouse)
    ]
    return _union_orders(table.read() for table in tables).select(
        *ORDER_FIELDS, "archived_at"
    )


def read_archived_history(warehouse: Warehouse) -> DataFrame:
    """Read all archived orders, using the compacted archive in place of its source snapshots.

    Each row includes ``order_date`` for partition pruning, ``raw_json`` where available, and the
    number of ``copies`` it represents.
    """
    partitioned = (warehouse[spec].read() for spec in (COMPACTED_ARCHIVE, COLD_ORDERS))
    orders = _union_orders(
        [*partitioned, _read_unpartitioned_copies(warehouse).select("*", order_date())]
    )
    copy_count = F.coalesce("copies", F.lit(1)).alias("copies")
    return orders.select(
        *ORDER_FIELDS, "raw_json", "archived_at", "order_date", copy_count
    )


def compact_all_archives(warehouse: Warehouse) -> None:
    """Merge new snapshots into the compacted archive so that history reads can skip them."""
    label = f"compaction-{uuid.uuid4()}"
    snapshots = _read_uncompacted_snapshots(warehouse)
    entries = _read_compacted_snapshots(warehouse).unionByName(
        describe_archives(snapshots)
    )
    warehouse[COMPACTED_SNAPSHOTS].replace(entries, label)
    retired_ids = snapshots.groupBy("order_id").agg(
        F.min("archived_at").alias("archived_at")
    )
    warehouse[RETIRED_ORDER_IDS].append(retired_ids)
    compact_archive(warehouse, snapshots, label)


def get_earliest_copies(archived_orders: DataFrame) -> DataFrame:
    """Deduplicate by order ID, keeping the copy with the earliest ``archived_at``."""
    return first_per_key(
        archived_orders, "order_id", _archive_time_sort_key("archived_at")
    )


def merge_history(
    live_orders: DataFrame,
    archived_orders: DataFrame,
    fields: Sequence[str] = ORDER_FIELDS[1:],
) -> DataFrame:
    """Return one row per order: its earliest archived copy, falling back to its hot table row.

    ``in_hot`` and ``archive_copies`` indicate where the order is stored. Pass only the ``fields``
    you need, since all of them are shuffled.
    """
    weight = F.col("copies") if "copies" in archived_orders.columns else F.lit(1)
    copies = archived_orders.select(
        "order_id",
        *fields,
        _archive_time_sort_key("archived_at").alias("rank"),
        weight.alias("copies"),
    ).union(live_orders.select("order_id", *fields, F.lit(_HOT), F.lit(0)))
    in_hot = (F.max("rank") == _HOT).alias("in_hot")
    copy_count = F.sum("copies").alias("archive_copies")
    return first_per_key(copies, "order_id", "rank", in_hot, copy_count).drop(
        "rank", "copies"
    )


def read_merged_history(
    warehouse: Warehouse, fields: Sequence[str] = ORDER_FIELDS[1:]
) -> DataFrame:
    """Read the hot table and all archives, and combine them with ``merge_history``."""
    return merge_history(
        warehouse[ORDERS_LIVE].read(), read_archived_history(warehouse), fields
    )


def compute_revenue_trend(orders: DataFrame) -> DataFrame:
    """Compute daily revenue, its rolling 7-day and running totals, and its week-over-week ratio.

    The window processes only one row per date, regardless of order volume.
    """
    date_window = Window.orderBy(F.unix_date("order_date"))
    revenue = F.sum("exact")
    revenue_7d_ago = revenue.over(date_window.rangeBetween(-7, -7))
    return (
        filter_valid_order_times(orders)
        .groupBy("order_date")
        .agg(
            F.count("*").alias("order_count"), money_sum("total_amount").alias("exact")
        )
        .select(
            "order_date",
            "order_count",
            to_double_or_zero(F.col("exact")).alias("revenue"),
            to_double_or_zero(revenue.over(date_window.rangeBetween(-6, 0))).alias(
                "revenue_7d"
            ),
            to_double_or_zero(revenue.over(date_window)).alias("running_revenue"),
            safe_divide(F.zeroifnull("exact"), revenue_7d_ago).alias("week_ratio"),
        )
    )


def restore_dates(warehouse: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Restore archived orders in an inclusive date range to the hot table, and return them.

    An order is restored from its earliest copy, and only if that copy is in the range and the order
    is not already in the hot table. Missing ``raw_json`` is rebuilt from the order's fields.
    """
    hot_table = warehouse[ORDERS_LIVE]
    # Read full rows only for the range. Find earlier copies elsewhere by ID and archive time.
    in_range = read_archived_history(warehouse).filter(
        F.col("order_date").between(start_date, end_date)
    )
    other_copies = _union_orders(
        [warehouse[RETIRED_ORDER_IDS].read(), _read_unpartitioned_copies(warehouse)]
    ).select(
        F.col("order_id").alias("other_id"),
        _archive_time_sort_key("archived_at").alias("other_rank"),
    )
    is_earlier = F.col("other_rank") < _archive_time_sort_key("archived_at")
    restored = checkpointed(
        get_earliest_copies(in_range)
        .join(
            other_copies, (F.col("other_id") == F.col("order_id")) & is_earlier, "anti"
        )
        .join(hot_table.read().select("order_id"), "order_id", "anti")
    )
    raw_json = F.coalesce("raw_json", F.to_json(F.struct(*ORDER_FIELDS)))
    hot_table.append(restored.withColumn("raw_json", raw_json))
    return restored.select(*ORDER_FIELDS, "archived_at")


def _archive_time_sort_key(timestamp_col: str) -> Column:
    return F.coalesce(F.unix_micros(timestamp_col), F.lit(_UNDATED))


def _union_orders(dfs: Iterable[DataFrame]) -> DataFrame:
    orders = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return orders.filter(F.col("order_id").isNotNull())


def _read_compacted_snapshots(warehouse: Warehouse) -> DataFrame:
    last_compaction = warehouse[COMPACTED_ARCHIVE].last_revision()
    table = warehouse[COMPACTED_SNAPSHOTS]
    if last_compaction and last_compaction.label:
        return table.read_write(last_compaction.label)
    return table.read().limit(0)


def _read_uncompacted_snapshots(warehouse: Warehouse) -> DataFrame:
    compacted = _read_compacted_snapshots(warehouse)
    uncompacted_orders = (
        warehouse[ARCHIVED_ORDERS].read().join(compacted, "archived_at", "left_anti")
    )
    compacted_names = {name for (name,) in compacted.select("archive_name").collect()}
    pending_names = (
        name for name in list_snapshot_names(warehouse) if name not in compacted_names
    )
    return _union_orders(
        [
            uncompacted_orders,
            *(get_snapshot_table(warehouse, name).read() for name in pending_names),
        ]
    )


def _read_unpartitioned_copies(warehouse: Warehouse) -> DataFrame:
    """Read the archived copies that are not partitioned by order date."""
    return _union_orders(
        [_read_uncompacted_snapshots(warehouse), warehouse[IMPORTED_ORDERS].read()]
    )
