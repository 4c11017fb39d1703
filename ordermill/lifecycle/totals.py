"""Materialized all-time dashboard totals that count each hot or archived order exactly once.

Moving, purging or restoring orders therefore leaves the totals unchanged. The totals record how
many appends they cover, so orders added outside the normal ingestion path are detected.
"""

from pyspark.sql import DataFrame

from ordermill.analytics import dashboard
from ordermill.functions.measures import TOTAL_COLUMNS, TOTALS_DDL, sum_columns
from ordermill.lifecycle.history import has_archives, read_merged_history
from ordermill.schema import ARCHIVED_ORDERS, IMPORTED_ORDERS, ORDERS_LIVE, TableSpec
from ordermill.sources.warehouse import Warehouse

LIVE_KPIS = TableSpec("live_kpis", f"scope STRING, city STRING, {TOTALS_DDL}")

_KPI_INPUT_COLUMNS = ("city", "total_amount", "payment_status", "order_status")


def get_live_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored totals, or recompute them from the orders if they are stale."""
    if _get_stored_version_label(warehouse) == _build_version_label(
        warehouse, warehouse[ORDERS_LIVE].last_append()
    ):
        return warehouse[LIVE_KPIS].read()
    if has_archives(warehouse):
        return dashboard.build_totals_snapshot(
            read_merged_history(warehouse, _KPI_INPUT_COLUMNS)
        )
    return dashboard.build_totals_snapshot(warehouse[ORDERS_LIVE].read())


def update_live_totals(warehouse: Warehouse, landed: str = "") -> None:
    """Refresh the stored totals, incrementally if only the write labelled ``landed`` is missing."""
    hot_table = warehouse[ORDERS_LIVE]
    totals_table = warehouse[LIVE_KPIS]
    last_append = hot_table.last_append()
    landed_write = hot_table.labelled(landed)
    stored_version = _get_stored_version_label(warehouse)
    if (
        landed_write
        and landed_write.last == last_append
        and stored_version == _build_version_label(warehouse, last_append - 1)
    ):
        partial_totals = totals_table.read().unionByName(
            dashboard.build_totals_snapshot(hot_table.read_write(landed))
        )
        updated_totals = partial_totals.groupBy("scope", "city").agg(
            *sum_columns(*TOTAL_COLUMNS)
        )
    else:
        updated_totals = get_live_totals(warehouse)
    totals_table.replace(updated_totals, _build_version_label(warehouse, last_append))


def _build_version_label(warehouse: Warehouse, hot_appends: int) -> str:
    archived_appends, imported_appends = (
        warehouse[spec].last_append() for spec in (ARCHIVED_ORDERS, IMPORTED_ORDERS)
    )
    return f"appends-{hot_appends}-{archived_appends}-{imported_appends}"


def _get_stored_version_label(warehouse: Warehouse) -> str | None:
    revision = warehouse[LIVE_KPIS].last_revision()
    return revision and revision.label
