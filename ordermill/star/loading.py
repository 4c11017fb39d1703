"""Load batches of clean orders into the star schema and repair the fact table."""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.analytics.kpis import compute_kpis_by
from ordermill.ingest.parsing import is_incomplete
from ordermill.lifecycle.history import read_merged_history
from ordermill.schema import DIMENSION_LOADS, FACT_FIELDS, FACT_ORDERS, KPI_LOG
from ordermill.session import run_concurrently
from ordermill.sources.warehouse import Warehouse
from ordermill.star.dimensions import DIMENSION_FIELDS, extend_dimension, record_load


def load_batch(
    warehouse: Warehouse, orders: DataFrame, batch_id: int, label: str
) -> None:
    """Load clean ``orders`` into the star schema. They should be cached and have ``loaded_at``.

    Dimensions are written first so readers never see a fact without its dimension rows. The KPI
    log is written last and marks the batch as complete. A retry with the same ``label`` performs
    only the writes that were not committed.
    """
    dim_tasks = (
        partial(extend_dimension, warehouse, d, orders, label) for d in DIMENSION_FIELDS
    )
    history_tasks = (
        partial(record_load, warehouse, d, orders, label) for d in DIMENSION_LOADS
    )
    run_concurrently(warehouse.spark, *dim_tasks, *history_tasks)
    warehouse[FACT_ORDERS].append(orders, label)
    kpis = compute_kpis_by(orders, "loaded_at", "city").withColumn(
        "batch_id", F.lit(batch_id)
    )
    warehouse[KPI_LOG].append(kpis, label)


def first_loads(facts: DataFrame) -> DataFrame:
    """Return the earliest loaded row per order, with the order's row count in ``copies``.

    Ties on ``loaded_at`` are broken by the remaining columns, so the result is deterministic.
    """
    other_cols = [
        name for name in facts.columns if name not in ("order_id", "loaded_at")
    ]
    return (
        facts.groupBy("order_id")
        .agg(
            F.min(F.struct("loaded_at", *other_cols)).alias("first"),
            F.count("*").alias("copies"),
        )
        .select("order_id", "first.*", "copies")
        .select(*facts.columns, "copies")
    )


def deduplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Atomically deduplicate the fact table, keeping each order's first load, and return it.

    The new files also store ``copies``, which is not visible to readers using the standard schema.
    """
    fact_table = warehouse[
        replace(FACT_ORDERS, ddl=f"{FACT_ORDERS.ddl}, copies BIGINT")
    ]
    fact_table.rewrite(lambda df: first_loads(df.drop("copies")))
    return fact_table.read()


def backfill_facts(warehouse: Warehouse) -> DataFrame:
    """Append and return the complete raw orders, hot or archived, missing from the fact table."""
    facts = warehouse[FACT_ORDERS]
    complete = (
        read_merged_history(warehouse).filter(~is_incomplete()).select(*FACT_FIELDS)
    )
    missing = complete.join(
        facts.read().select("order_id").distinct(), "order_id", "left_anti"
    )
    label = f"backfill-{uuid.uuid4()}"
    facts.append(missing.withColumn("loaded_at", F.current_timestamp()), label)
    return facts.read_write(label)
