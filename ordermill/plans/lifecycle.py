"""Queries for sizing, archiving and restoring raw orders, and reading hot and cold storage."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.analytics.kpis import compute_kpis_by
from ordermill.lifecycle import (
    cold,
    history,
    imports,
    manifest,
    purge,
    sizing,
    snapshots,
)
from ordermill.plans.inputs import (
    read_hot_and_archived_orders,
    read_live_orders_with_sizes,
    read_table,
    create_working_copy,
)
from ordermill.schema import ARCHIVE_FILES, ARCHIVED_ORDERS, ORDER_FIELDS, ORDERS_LIVE
from ordermill.sources.warehouse import create_empty_warehouse


def archive_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hot table's size and whether it exceeds the 300 MiB threshold."""
    return sizing.check_size_threshold(read_live_orders_with_sizes(spark, data_dir))


def hot_size_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hot table's size per order date."""
    return sizing.compute_size_by_date(read_live_orders_with_sizes(spark, data_dir))


def archive_snapshot(
    spark: SparkSession,
    data_dir: str,
    threshold_mb: float = 0,
    archived_at: datetime = datetime(2025, 5, 30, 4, 5, 6, tzinfo=UTC),
) -> DataFrame:
    """Copy the hot table to a JSON snapshot and read it back; a threshold of 0 forces the copy."""
    warehouse = create_working_copy(spark, data_dir, ORDERS_LIVE)
    snapshots.snapshot_if_large(warehouse, archived_at, threshold_mb)
    archive_name = manifest.archive_name(archived_at)
    snapshot = snapshots.get_snapshot_table(warehouse, archive_name).read()
    return snapshot.select(
        F.lit(archive_name).alias("archive_name"), *ORDER_FIELDS, "raw_json"
    )


def archive_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the hot table to a JSON archive partitioned by order date and list the partitions."""
    warehouse = create_working_copy(spark, data_dir, ORDERS_LIVE)
    cold.copy_to_cold(warehouse, datetime.now(UTC))
    return cold.build_partition_report(warehouse[cold.COLD_ORDERS].read())


def hot_cold_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move old order dates to cold storage until half the hot table, or 300 MiB, remains."""
    warehouse = create_working_copy(spark, data_dir, ORDERS_LIVE)
    cold.move_to_cold(warehouse, datetime.now(UTC), budget_share=0.5)
    hot_rows, cold_rows = (
        warehouse[spec]
        .read(derived=True)
        .select("order_id", "order_date", F.lit(tier).alias("storage"), "total_amount")
        for tier, spec in {"hot": ORDERS_LIVE, "cold": cold.COLD_ORDERS}.items()
    )
    return hot_rows.union(cold_rows)


def hot_table_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge fully archived orders from the hot table and return the rest with retention reasons."""
    warehouse = create_working_copy(spark, data_dir, ORDERS_LIVE, ARCHIVED_ORDERS)
    purge.purge_archived(warehouse)
    archived = history.read_archived_history(warehouse)
    retained = purge.with_keep_reasons(warehouse[ORDERS_LIVE].read(), archived)
    return retained.select("order_id", "total_amount", "raw_json", "keep_reason")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each snapshot's timestamp, record count and order time range in the manifest."""
    warehouse = create_empty_warehouse(spark)
    entries = manifest.describe_archives(read_table(spark, data_dir, ARCHIVED_ORDERS))
    manifest.record_archives(warehouse, entries)
    return warehouse[manifest.MANIFEST].read()


def archive_files_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy snapshot files as typed archive rows, quarantining malformed files."""
    warehouse = create_empty_warehouse(spark)
    imports.import_files(
        warehouse, read_table(spark, data_dir, ARCHIVE_FILES, for_json=True)
    )
    return warehouse[imports.IMPORTED_ORDERS].read()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact overlapping snapshots into one verified archive by date and report the reduction."""
    warehouse = create_empty_warehouse(spark)
    cold.compact_archive(warehouse, read_table(spark, data_dir, ARCHIVED_ORDERS))
    return cold.build_compaction_report(warehouse[cold.COMPACTED_ARCHIVE].read())


def archive_restore(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 5, 1),
    last: date = date(2025, 5, 11),
) -> DataFrame:
    """Restore a range of order dates from the archive to the hot table."""
    warehouse = create_working_copy(spark, data_dir, ORDERS_LIVE, ARCHIVED_ORDERS)
    return history.restore_dates(warehouse, first, last)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hot and archived orders, deduplicated to one row per order."""
    return read_hot_and_archived_orders(spark, data_dir, ORDER_FIELDS[1:])


def history_city_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute city KPIs over both hot and archived orders, so archiving does not affect them."""
    fields = ["city", "total_amount", "payment_status", "order_status"]
    return compute_kpis_by(
        read_hot_and_archived_orders(spark, data_dir, fields), "city"
    )


def history_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue over hot and archived orders, with weekly and running totals."""
    orders = read_hot_and_archived_orders(
        spark, data_dir, ["order_timestamp", "total_amount"]
    )
    return history.compute_revenue_trend(orders)
