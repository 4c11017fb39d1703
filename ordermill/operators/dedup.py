"""Deduplication by key, row hashing, and filtering out rows that are already stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.session import fits_broadcast


def first_per_key(
    df: DataFrame, key: str, order: Column | str, *aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key, plus any aggregates in ``aggs``.

    Uses an aggregation rather than a window, so each task shuffles only one row per key,
    regardless of the number of duplicates.
    """
    value_cols = [name for name in df.columns if name != key]
    deduped = df.groupBy(key).agg(
        F.min_by(F.struct(*value_cols), order).alias("first"), *aggs
    )
    return deduped.select(key, "first.*", *deduped.columns[2:])


def row_digest(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of the column values and null positions, for comparing rows.

    A shuffle then carries eight bytes instead of the full row. Two different rows collide with a
    probability of one in 2 ** 64.
    """
    return F.xxhash64(*columns, *map(F.isnull, columns))


def in_batch_offset_range(batch: DataFrame) -> Column:
    """Build a filter on the batch's ``msg_offset`` range, to prune tables sorted by offset."""
    min_offset, max_offset = batch.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    return F.col("msg_offset").between(F.lit(min_offset), F.lit(max_offset))


def filter_new_rows(
    batch: DataFrame, existing: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose key is not in ``existing``. Batch keys must be unique.

    A plain anti join can only hash its right side, so it would shuffle every existing key for every
    batch. If the batch is small enough to broadcast, a semi join prunes those keys during the scan.
    For a larger batch they are shuffled either way, and pruning would only compute the batch twice.
    """
    key_cols = list(key_cols)
    existing_keys = existing.select(key_cols).distinct()
    batch_keys = batch.select(key_cols)
    if fits_broadcast(batch_keys):
        existing_keys = existing_keys.join(batch_keys, key_cols, "left_semi")
    return batch.join(existing_keys, key_cols, "left_anti")
