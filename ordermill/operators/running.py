"""Running sums and as-of lookups that stay parallel under key skew.

A window sends all rows of a key to one task. This module uses a two-level prefix scan instead:
each key's rows are split into consecutive blocks that are scanned independently. A second scan
runs over one summary row per block, and its result is joined back to the blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import MINUTE, period_number
from ordermill.operators.skew import find_hot_keys
from ordermill.session import checkpointed


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the rows preceding or following the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Apply the aggregate over an expanding window, which needs only a single pass."""
        window = Window.partitionBy(*keys).orderBy(*map(self.direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of ``value`` over preceding rows, which is 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b), F.asc
    )


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value`` over preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max, F.greatest, F.asc)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value`` over following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, F.least, F.desc)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates, partitioned by non-null ``keys`` and sorted by ``order``.

    ``block`` must be non-decreasing in ``order``. If it is null for all rows of a key, that key
    is not split and costs no more than a plain window.
    """
    block_keys = [*keys, "block"]
    with_blocks = rows.withColumn("block", block)
    summaries = (
        with_blocks.filter(F.col("block").isNotNull())
        .groupBy(block_keys)
        .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
    )
    across = [
        agg.over(F.col(name), keys, ["block"]).alias(name) for name, agg in aggs.items()
    ]
    within = [
        agg.over(agg.value, block_keys, order).alias(name) for name, agg in aggs.items()
    ]
    combined = {
        name: agg.combine(F.col("within")[name], F.col("across")[name])
        for name, agg in aggs.items()
    }
    return (
        with_blocks.withColumn("within", F.struct(*within))
        .join(
            summaries.select(*block_keys, F.struct(*across).alias("across")),
            block_keys,
            "left",
        )
        .withColumns(combined)
        .drop("block", "within", "across")
    )


def with_range_buckets(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a ``range`` column of evenly sized blocks by ``order`` for ``with_running_aggregates``."""
    return checkpointed(
        rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )


def hot_key_minute_blocks(rows: DataFrame, key: str, timestamp_col: str) -> Column:
    """Return blocks for ``with_running_aggregates``: one per minute for hot keys, else null."""
    return F.when(
        F.col(key).isin(find_hot_keys(rows, key)), period_number(timestamp_col, MINUTE)
    )
