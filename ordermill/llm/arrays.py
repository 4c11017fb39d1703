"""Vectorized NumPy and Arrow helpers for processing variable-length rows within a Spark task.

Rows are stored as a flat array plus *offsets*: row i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, a bijection with full avalanche."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row independently of the others. Empty rows sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any column changes value."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all columns are constant."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def lookup_sorted(
    keys: np.ndarray, sorted_keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each key's value by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(keys), values.dtype)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return values[indices] * (sorted_keys[indices] == keys)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and inverse indices. Uses hashing, which is faster than sorting."""
    encoded = pa.array(keys).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def to_arrow(values: np.ndarray) -> pa.Array:
    """Convert to a Spark-compatible Arrow array, reinterpreting uint64 bits as a signed BIGINT."""
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values)


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    flat = to_arrow(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow column of numeric lists into a NumPy array."""
    combined = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return combined.flatten().to_numpy()


def pack_by_bucket(buckets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Return one row per ``bucket``, collecting each column's values into a list.

    Shuffling packed rows is much cheaper than shuffling one row per element.
    """
    downcast_buckets = buckets.astype(np.min_scalar_type(buckets.max(initial=0)))
    sort_indices = np.argsort(downcast_buckets, kind="stable")
    offsets = run_offsets(downcast_buckets[sort_indices])
    lists = {
        name: to_lists(values[sort_indices], offsets)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {
            "bucket": downcast_buckets[sort_indices[offsets[:-1]]].astype(np.int64),
            **lists,
        }
    )


def iter_slices(array: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of an Arrow array, each at most ``max_bytes`` or a single row."""
    if len(array) <= 1 or array.nbytes <= max_bytes:
        yield array
    else:
        yield from iter_slices(array[: len(array) // 2], max_bytes)
        yield from iter_slices(array[len(array) // 2 :], max_bytes)
