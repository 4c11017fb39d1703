"""Timestamped JSON snapshots of the full hot table, taken when it exceeds a size threshold."""

import logging
from datetime import datetime

from pyspark.sql import functions as F

from ordermill.lifecycle.manifest import (
    MANIFEST,
    NAME_PREFIX,
    archive_name,
    describe_archives,
    record_archives,
)
from ordermill.lifecycle.sizing import HOT_LIMIT_MB, check_size_threshold
from ordermill.schema import ORDERS_LIVE, TableSpec
from ordermill.sources.folders import Folder
from ordermill.sources.tables import Table
from ordermill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Each snapshot is a separate table in a directory named after it. Records store both the parsed
# fields and the raw JSON, so an uncompressed snapshot would be several times the hot table's size.
SNAPSHOTS = TableSpec(
    "snapshots",
    f"{ORDERS_LIVE.ddl}, archived_at TIMESTAMP",
    format="json",
    gzipped=True,
)


class ArchiveMismatch(RuntimeError):
    """Raised when an archive does not contain the expected orders on read-back."""


def get_snapshot_table(warehouse: Warehouse, name: str) -> Table:
    """Return the table for the named snapshot. It is empty if the snapshot does not exist."""
    return Table(
        warehouse.spark, SNAPSHOTS, f"{warehouse.location(SNAPSHOTS.name)}/{name}"
    )


def list_snapshot_names(warehouse: Warehouse) -> list[str]:
    """Return all snapshot names, oldest first."""
    names = Folder(warehouse.spark, warehouse.location(SNAPSHOTS.name)).names()
    return sorted(name for name in names if name.startswith(NAME_PREFIX))


def has_current_snapshot(warehouse: Warehouse) -> bool:
    """Return whether the latest snapshot is in the manifest and matches the hot table's version."""
    for name in list_snapshot_names(warehouse)[-1:]:
        if get_snapshot_table(warehouse, name).labelled(_get_hot_version(warehouse)):
            return (
                not warehouse[MANIFEST]
                .read()
                .filter(F.col("archive_name") == name)
                .isEmpty()
            )
    return False


def snapshot_if_large(
    warehouse: Warehouse, archived_at: datetime, threshold_mb: float = HOT_LIMIT_MB
) -> int:
    """Snapshot the hot table if it exceeds the threshold, and return the number of records copied.

    An existing snapshot with the same name is overwritten. The hot table is not changed.
    """
    version = _get_hot_version(warehouse)
    live_orders = warehouse[ORDERS_LIVE].read(derived=True)
    stats = check_size_threshold(live_orders, threshold_mb).first()
    if not stats.should_archive:
        log.info(
            "The hot table holds %.2f of %s MiB; nothing to do",
            stats.size_mb,
            threshold_mb,
        )
        return 0

    name = archive_name(archived_at)
    snapshot = get_snapshot_table(warehouse, name)
    snapshot_ts = F.lit(archived_at.replace(microsecond=0))
    snapshot.replace(live_orders.withColumn("archived_at", snapshot_ts), version)
    record_archives(warehouse, describe_archives(snapshot.read()))
    entry = (
        warehouse[MANIFEST].read().filter(F.col("archived_at") == snapshot_ts).first()
    )
    if entry is None or entry.record_count != stats.row_count:
        raise ArchiveMismatch(
            f"{name} does not hold the hot table's {stats.row_count} records"
        )
    log.info("Archived %d records as %s", entry.record_count, name)
    return entry.record_count


def _get_hot_version(warehouse: Warehouse) -> str:
    hot_table = warehouse[ORDERS_LIVE]
    revision = hot_table.last_revision()
    return f"hot-{hot_table.last_append()}-{revision.rank if revision else 0}"
