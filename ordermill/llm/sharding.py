"""Build size-balanced shards from sampled split points, using only DataFrame functions.

Each record's sort key is a hash of its group followed by a hash of its id. Quantiles of a
size-weighted key sample split the key space into ranges much smaller than a shard. Oversized ranges
are resampled and split again, and consecutive ranges are combined into shards. Hashing also
randomizes the corpus order. Data collected to the driver scales with shard count, not row count.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ordermill.functions.draws import RandomColumnGenerator
from ordermill.llm.frames import materialize, unique_column_name
from ordermill.operators.running import (
    with_range_buckets,
    sum_before,
    with_running_aggregates,
)

RANGES_PER_SHARD = 64

_SAMPLES_PER_RANGE = 16
_ID_BITS = 22
_GROUP_KEYS = 2**_ID_BITS


def with_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    key: str = "doc_id",
    group_col: str = "text",
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's contiguous zero-based index in that shard.

    A shard's total ``size`` differs from the mean by at most the largest record or ``2 /
    ranges_per_shard`` of the mean, whichever is greater. Rows with the same ``group_col`` value
    stay in one shard unless their total exceeds that margin, in which case they are split by
    ``key``. Rows that match on both columns count as one record. Nulls are treated as ordinary
    values, and a null or negative size counts as 0.
    """
    if num_shards < 1 or ranges_per_shard < 1:
        raise ValueError(
            "The numbers of shards and of ranges per shard must be positive"
        )
    group_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(group_col), _ID_BITS + 2), _ID_BITS
    )
    sort_key = group_bits + F.pmod(F.xxhash64(key), F.lit(_GROUP_KEYS))
    weight = F.greatest(size.cast("long"), F.lit(0))
    records = materialize(
        rows.select(sort_key.alias("key"), weight.alias("size"))
        .groupBy("key")
        .agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    )
    ranges = _build_balanced_ranges(records, num_shards * ranges_per_shard)
    shard_ids, start_slots = _assign_ranges_to_shards(ranges, num_shards)

    sort_key_col = unique_column_name(rows, "key")
    range_col = unique_column_name(rows, "range")
    ranged = rows.withColumn(sort_key_col, sort_key).withColumn(
        range_col,
        range_index(F.col(sort_key_col), [key_range.low for key_range in ranges[1:]]),
    )
    row_index = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col, key))
        - 1
    )
    return ranged.withColumns(
        {
            "shard": F.get(_long_array_literal(shard_ids), range_col).cast("int"),
            "slot": F.get(_long_array_literal(start_slots), range_col) + row_index,
        }
    ).drop(sort_key_col, range_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of ``with_shards`` to a new directory as Parquet, partitioned by shard.

    Multiple tasks write a large shard. Reading its files in name order yields rows in slot order.
    """
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _build_balanced_ranges(records: DataFrame, target_range_count: int) -> list[Row]:
    """Return ranges in key order, each no larger than max(2 * target size, largest record)."""
    total_size, max_record_size = records.agg(F.sum("size"), F.max("size")).first()
    step = (total_size or 0) / target_range_count
    split_points: list[int] = []
    while True:
        ranged = records.withColumn("range", range_index(F.col("key"), split_points))
        aggregates = F.min("key"), F.max("key"), F.sum("size"), F.sum("rows")
        range_stats = ranged.groupBy("range").agg(*aggregates)
        ranges = sorted(
            range_stats.toDF("range", "low", "high", "size", "rows").collect()
        )
        overfull = [
            key_range
            for key_range in ranges
            if key_range.size > max(2 * step, max_record_size)
        ]
        if not overfull:
            return ranges
        split_points = sorted(
            {*split_points, *_subdivide(ranged, overfull, step, seed=len(split_points))}
        )


def _subdivide(
    ranged: DataFrame, overfull: Sequence[Row], step: float, seed: int
) -> set[int]:
    """Sample each oversized range and return split points at every ``step`` of cumulative size.

    The split points isolate a selected key's whole group, or just the key if its range is already
    a single group. A range's highest key is always selected, so each iteration makes progress.
    """
    sample_step = math.ceil(step / _SAMPLES_PER_RANGE)
    is_sampled = RandomColumnGenerator(seed, F.col("key")).uniform(
        "splitter"
    ) * sample_step < F.col("size")
    is_overfull = F.array_contains(
        _long_array_literal([key_range.range for key_range in overfull]), F.col("range")
    )
    sample = ranged.filter(is_sampled & is_overfull).select(
        F.col("range").alias("number"),
        "key",
        F.greatest("size", F.lit(sample_step)).alias("size"),
    )
    bucketed = with_range_buckets(sample, ["key"])
    preceding_size = sum_before(F.col("size"))
    quantiles = (
        with_running_aggregates(
            bucketed, ["number"], ["key"], F.col("range"), before=preceding_size
        )
        .filter(
            F.floor((F.col("before") + F.col("size")) / step)
            > F.floor(F.col("before") / step)
        )
        .select("number", "key")
        .collect()
    )
    split_widths = {
        key_range.range: (
            1
            if key_range.low >> _ID_BITS == key_range.high >> _ID_BITS
            else _GROUP_KEYS
        )
        for key_range in overfull
    }
    return {
        key - key % split_widths[range_id] + offset
        for range_id, key in [
            *quantiles,
            *((key_range.range, key_range.high) for key_range in overfull),
        ]
        for offset in (0, split_widths[range_id])
    }


def _assign_ranges_to_shards(
    ranges: Sequence[Row], num_shards: int
) -> tuple[list[int], list[int]]:
    """Return the shard containing each range's midpoint, and the slot of each range's first row."""
    total_size = max(sum(key_range.size for key_range in ranges), 1)
    shard_ids = []
    start_slots = []
    row_counts = [0] * num_shards
    preceding_size = 0
    for key_range in ranges:
        shard = min(
            (2 * preceding_size + key_range.size) * num_shards // (2 * total_size),
            num_shards - 1,
        )
        shard_ids.append(shard)
        start_slots.append(row_counts[shard])
        row_counts[shard] += key_range.rows
        preceding_size += key_range.size
    return shard_ids, start_slots


def range_index(key: Column, split_points: Sequence[int]) -> Column:
    """Count the ascending ``split_points`` that are at most ``key``, using binary search."""
    bounds = _long_array_literal(split_points)
    strides = _long_array_literal(
        [2**power for power in reversed(range(len(split_points).bit_length()))]
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride.cast("int")
        return F.when(F.get(bounds, next_index - 1) <= key, next_index).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array from one JSON literal, which Spark plans far faster than one per element."""
    return F.from_json(F.lit(json.dumps(values)), "array<long>")
