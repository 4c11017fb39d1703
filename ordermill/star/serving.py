"""Sync new load batches and the city KPI snapshot to an external serving store."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.kpis import compute_city_kpis
from ordermill.operators.skew import lookup_join
from ordermill.schema import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_ORDERS,
    KPI_CITY,
    TableSpec,
)
from ordermill.session import checkpointed, run_concurrently
from ordermill.sources.connectors import ExternalTable
from ordermill.sources.warehouse import Warehouse

BATCHED_TABLES = (FACT_ORDERS, DIM_CUSTOMERS, DIM_PRODUCTS)


@dataclass(frozen=True)
class ServingStore:
    """A data source ``format`` and ``options``, with ``{table}`` as the table name placeholder."""

    format: str
    options: Mapping[str, str]

    def __post_init__(self) -> None:
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "One option must hold {table}, or all tables would go to one place"
            )

    def __getitem__(self, spec: TableSpec) -> ExternalTable:
        options = {
            key: value.replace("{table}", spec.name)
            for key, value in self.options.items()
        }
        return ExternalTable(self.format, options)


def sync_store(
    warehouse: Warehouse, store: ServingStore, loaded_before: datetime | None = None
) -> dict[TableSpec, int]:
    """Sync missing batches, overwrite the city KPIs, and return the row count written per table.

    A batch is all rows with the same ``loaded_at``. Progress is read from the store itself, so the
    next run completes an interrupted sync. Dimensions are written first and KPIs last.
    """
    cutoff_filter = F.col("loaded_at") < loaded_before if loaded_before else F.lit(True)
    sources = {
        spec: warehouse[spec].read().filter(cutoff_filter) for spec in BATCHED_TABLES
    }

    def sync_table(spec: TableSpec) -> int:
        return _sync_missing_rows(sources[spec], store[spec], spec)

    dimensions = BATCHED_TABLES[1:]
    counts = run_concurrently(
        warehouse.spark, *(partial(sync_table, spec) for spec in dimensions)
    )
    row_counts = dict(zip(dimensions, counts, strict=True)) | {
        FACT_ORDERS: sync_table(FACT_ORDERS)
    }
    kpis = checkpointed(compute_city_kpis(sources[FACT_ORDERS]))
    store[KPI_CITY].replace(kpis)
    return row_counts | {KPI_CITY: kpis.count()}


def _sync_missing_rows(rows: DataFrame, target: ExternalTable, spec: TableSpec) -> int:
    """Append the rows missing from ``target`` and return their count.

    Batches are compared by row count. A row-level diff runs only if a batch was partially written.
    """
    existing = target.read_or_empty(rows.sparkSession, spec)
    target_counts = existing.groupBy("loaded_at").agg(F.count("*").alias("arrived"))
    batches = (
        rows.groupBy("loaded_at")
        .count()
        .join(target_counts, "loaded_at", "left")
        .fillna(0)
    )
    pending = checkpointed(batches.filter("arrived < count"))
    num_missing, num_partial = pending.selectExpr(
        "sum(count - arrived)", "count_if(arrived > 0)"
    ).first()
    if not num_missing:
        return 0

    def filter_pending(df: DataFrame) -> DataFrame:
        return (
            lookup_join(df, pending, "loaded_at")
            .filter("count > 0")
            .select(rows.columns)
        )

    pending_rows = filter_pending(rows)
    target.append(
        pending_rows.exceptAll(filter_pending(existing))
        if num_partial
        else pending_rows
    )
    return num_missing
