"""Helpers for running checkpointed streams that write micro-batches to warehouse tables.

Each job takes ``every``: the trigger interval, or ``AVAILABLE_NOW`` to process all available
data and stop. In both modes the job resumes from its checkpoint.
"""

from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.functions.times import to_interval_string, filter_valid_order_times
from ordermill.ingest.parsing import filter_clean_messages, parse_messages
from ordermill.sources.topics import FileTopic, split_by_offset_range
from ordermill.sources.warehouse import Warehouse

DEFAULT_TRIGGER_INTERVAL = timedelta(seconds=10)
AVAILABLE_NOW = None


class Batch(NamedTuple):
    """A micro-batch. Its ``label`` is stable across replays and unique across checkpoints."""

    rows: DataFrame
    number: int
    label: str


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    process_batch: Callable[[Warehouse, Batch], None],
    every: timedelta | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch."""

    def on_batch(df: DataFrame, batch_id: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(warehouse, Batch(df, batch_id, f"{name}-{query_id}-{batch_id}"))

    trigger = (
        {"availableNow": True}
        if every is AVAILABLE_NOW
        else {"processingTime": to_interval_string(every)}
    )
    return (
        stream.writeStream.foreachBatch(on_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint(name))
        .trigger(**trigger)
        .start()
    )


def run_in_batches(
    start_query: Callable[..., StreamingQuery],
    backlog: DataFrame,
    warehouse: Warehouse,
    num_batches: int,
) -> None:
    """Run a job over a backlog one offset range at a time, staging each in the warehouse inbox."""
    inbox = FileTopic(warehouse.location("inbox"))
    for chunk in split_by_offset_range(backlog, num_batches):
        chunk.write.mode("append").parquet(inbox.path)
        start_query(
            inbox.stream(warehouse.spark), warehouse, AVAILABLE_NOW
        ).awaitTermination()


def parse_timestamped_orders(messages: DataFrame) -> DataFrame:
    """Parse messages and return the clean ones with a valid order timestamp."""
    return filter_valid_order_times(filter_clean_messages(parse_messages(messages)))
