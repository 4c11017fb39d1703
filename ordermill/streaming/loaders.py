"""Streaming jobs that load the order topic into the star schema, the hot table, or both."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import MINUTE
from ordermill.ingest.landing import land_orders, report_landing
from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.ingest.quarantine import QUARANTINE, get_rejected_messages
from ordermill.lifecycle.totals import LIVE_KPIS, update_live_totals
from ordermill.session import cached, run_concurrently
from ordermill.sources.warehouse import Warehouse
from ordermill.star.loading import load_batch
from ordermill.streaming.runner import DEFAULT_TRIGGER_INTERVAL, Batch, start_job

_STAR_JOB = "star_schema"
_LANDING_JOB = "live_orders"
_JOINT_JOB = "ingest"


def start_star_schema(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Load each batch's clean messages into the five dimensions, the fact table and the KPI log."""
    _check_no_conflicting_jobs(warehouse, _JOINT_JOB)
    clean = filter_clean_messages(_parse_with_metrics(messages)).drop(
        "payload", "arrival"
    )
    return start_job(_STAR_JOB, clean, warehouse, _load_star_schema, every)


def start_live_orders(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Land each order's first arrival in the hot table, quarantine rejects, and report outcomes."""
    _check_no_conflicting_jobs(warehouse, _JOINT_JOB)
    return start_job(
        _LANDING_JOB, _parse_with_metrics(messages), warehouse, _land_batch, every
    )


def start_live_kpis(
    messages: DataFrame, warehouse: Warehouse, every: timedelta | None = MINUTE
) -> StreamingQuery:
    """Land orders like ``start_live_orders``, and maintain the dashboard's all-time totals.

    Run only one of the two jobs, as they share a checkpoint. The totals are bootstrapped from the
    stored orders. Once they exist, every job that lands orders updates them.
    """
    _check_no_conflicting_jobs(warehouse, _JOINT_JOB)
    process_batch = partial(_land_batch, start_totals=True)
    return start_job(
        _LANDING_JOB, _parse_with_metrics(messages), warehouse, process_batch, every
    )


def start_ingest(
    messages: DataFrame,
    warehouse: Warehouse,
    every: timedelta | None = DEFAULT_TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Combine ``start_live_orders`` and ``start_star_schema`` in a single pass over the topic.

    A warehouse must use either this job or those two, since each reads the topic from the start.
    """
    _check_no_conflicting_jobs(warehouse, _STAR_JOB, _LANDING_JOB)
    return start_job(
        _JOINT_JOB, _parse_with_metrics(messages), warehouse, _land_and_load, every
    )


def has_separate_loads(warehouse: Warehouse) -> bool:
    """Return whether a standalone job has loaded the star schema or the hot table."""
    return warehouse.has_run(_STAR_JOB) or warehouse.has_run(_LANDING_JOB)


def _check_no_conflicting_jobs(warehouse: Warehouse, *conflicting_jobs: str) -> None:
    for job in filter(warehouse.has_run, conflicting_jobs):
        raise ValueError(
            f"The job {job} feeds this warehouse; this one would load the topic again"
        )


def _parse_with_metrics(messages: DataFrame) -> DataFrame:
    """Parse messages, add ``loaded_at``, and report counts as the ``messages`` observed metrics."""
    observed = parse_messages(messages).observe(
        "messages",
        F.count("*").alias("received"),
        F.count("order_id").alias("storable"),
        F.count_if(F.col("reason").isNull()).alias("clean"),
    )
    # In a stream this is the batch timestamp, which is checkpointed and stable across replays.
    return observed.withColumn("loaded_at", F.current_timestamp())


def _load_star_schema(warehouse: Warehouse, batch: Batch) -> None:
    with cached(batch.rows) as clean:
        clean.count()
        load_batch(warehouse, clean, batch.number, batch.label)


def _land_batch(warehouse: Warehouse, batch: Batch, start_totals: bool = False) -> None:
    with cached(batch.rows):
        _quarantine_and_fill_cache(warehouse, batch)
        _land_cached(warehouse, batch, start_totals)


def _land_and_load(warehouse: Warehouse, batch: Batch) -> None:
    with cached(batch.rows) as parsed:
        _quarantine_and_fill_cache(warehouse, batch)
        run_concurrently(
            warehouse.spark,
            lambda: _land_cached(warehouse, batch),
            lambda: load_batch(
                warehouse, filter_clean_messages(parsed), batch.number, batch.label
            ),
        )


def _quarantine_and_fill_cache(warehouse: Warehouse, batch: Batch) -> None:
    """Quarantine rejects, materializing the cache and metrics before any concurrent reads."""
    quarantine = warehouse[QUARANTINE]
    if quarantine.labelled(batch.label):
        batch.rows.count()
    else:
        quarantine.append(get_rejected_messages(batch.rows), batch.label)


def _land_cached(
    warehouse: Warehouse, batch: Batch, start_totals: bool = False
) -> None:
    land_orders(warehouse, batch.rows, batch.label)
    downstream_tasks = [
        partial(report_landing, warehouse, batch.rows, batch.number, batch.label)
    ]
    if start_totals or warehouse[LIVE_KPIS].exists():
        downstream_tasks.append(partial(update_live_totals, warehouse, batch.label))
    run_concurrently(warehouse.spark, *downstream_tasks)
