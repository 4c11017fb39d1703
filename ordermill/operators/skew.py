"""Hot key detection and skew-aware joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpointed, shuffle_partitions

BROADCAST_LIMIT_BYTES = 32 * 2**20
TILE_ROWS = 1_000

_BYTES_PER_CELL = 16
_MAX_HOT_KEYS = 10_000


def frequent_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values found in at least ``min_share`` of the rows, each with its exact ``count``.

    The result has at most ``1 / min_share`` rows. Counts are partially aggregated before the
    shuffle, and the final aggregation is distributed across all tasks.
    """
    return (
        rows.groupBy(column).count().filter(F.col("count") >= rows.count() * min_share)
    )


def find_hot_keys(rows: DataFrame, key: str) -> list:
    """Return the non-null keys that each fill an average shuffle partition or 2% of the rows.

    Returns at most 10,000 keys. They only select an execution strategy and never affect results.
    """
    num_partitions = min(max(shuffle_partitions(rows.sparkSession), 50), _MAX_HOT_KEYS)
    key_counts = frequent_values(rows, key, 1 / num_partitions).collect()
    return [value for value, _ in key_counts if value is not None]


def size_in_bytes(rows: DataFrame) -> int:
    """Estimate in-memory size from each cell's byte length as a string, plus a fixed overhead."""
    lengths = (
        F.zeroifnull(F.octet_length(F.col(name).cast("string")))
        for name in rows.columns
    )
    row_bytes = sum(lengths, F.lit(_BYTES_PER_CELL * len(rows.columns)))
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` that is unique on ``key``.

    The table is scanned first to estimate its size, so pass it checkpointed. Up to
    ``broadcast_limit`` bytes it is broadcast and ``rows`` is not shuffled. Above that, both sides
    are shuffled, except for hot keys. If ``rows`` is expensive to compute, pass a cheaper source of
    the same keys as ``keys_from``.
    """
    if size_in_bytes(table) <= broadcast_limit:
        return rows.join(F.broadcast(table), key, "left")
    return skew_join(
        rows, table, key, find_hot_keys(rows if keys_from is None else keys_from, key)
    )


def skew_join(rows: DataFrame, table: DataFrame, key: str, hot: list) -> DataFrame:
    """Left join ``rows`` to ``table`` without shuffling rows that have a ``hot`` or null key.

    The table's single row for each hot key is broadcast. ``rows`` is read twice, and downstream
    filters are pushed down to both scans.
    """
    is_hot = F.col(key).isin(hot) | F.col(key).isNull()
    hot_joined = rows.filter(is_hot).join(
        F.broadcast(table.filter(is_hot)), key, "left"
    )
    return hot_joined.union(rows.filter(~is_hot).join(table, key, "left"))


def repartitioned_join(
    rows: DataFrame, table: DataFrame, key: str, tasks: int
) -> DataFrame:
    """Split ``rows`` into ``tasks`` partitions and inner join to a ``table`` unique on ``key``.

    Spark sets join parallelism from the input size, which gives too few tasks when fan-out is high.
    Table rows are broadcast for keys that would fill at least half a partition. Both sides are read
    more than once, so pass them checkpointed.
    """
    key_counts = frequent_values(rows, key, 1 / min(2 * tasks, _MAX_HOT_KEYS)).collect()
    is_hot = F.col(key).isin([value for value, _ in key_counts if value is not None])
    hot_rows = rows.filter(is_hot).repartition(tasks, *rows.columns)
    other_rows = rows.filter(~is_hot).repartition(tasks, key)
    return hot_rows.join(F.broadcast(table.filter(is_hot)), key).union(
        other_rows.join(table, key)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner join with salting, for many-to-many keys that may be skewed on both sides.

    On each side, a key's rows are hashed into salt buckets (strips) of about ``tile_rows`` rows.
    Each pair of left and right buckets (a tile) gets its own join key. Both sides are read twice.
    """
    all_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    skewed_keys = checkpointed(
        all_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("is_left") / tile_rows).alias("left_strips"),
            F.ceil(F.count_if(~F.col("is_left")) / tile_rows).alias("right_strips"),
        )
        .filter(F.greatest("left_strips", "right_strips") > 1)
    )
    if skewed_keys.isEmpty():
        return left.join(right, key)

    def salt(df: DataFrame, side: str, other: str) -> DataFrame:
        buckets, other_buckets = (
            F.coalesce(f"{name}_strips", F.lit(1)) for name in (side, other)
        )
        joinable = lookup_join(df, skewed_keys, key).filter(other_buckets > 0)
        return joinable.select(
            *df.columns,
            F.pmod(F.xxhash64(*df.columns), buckets).alias(f"{side}_strip"),
            F.explode(F.sequence(F.lit(0), other_buckets - 1)).alias(f"{other}_strip"),
        )

    join_keys = [key, "left_strip", "right_strip"]
    return (
        salt(left, "left", "right")
        .join(salt(right, "right", "left"), join_keys)
        .drop(*join_keys[1:])
    )
