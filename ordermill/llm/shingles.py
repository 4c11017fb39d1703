"""Compute a corpus's shingle sets and the global shingle order used by the Jaccard join.

Shingles and sets are identified by 64-bit hashes. Rare shingles sort first: the order is by *band*,
the log2 of the number of sets containing a shingle, and then by a hash of those sets. Shingles
that occur in exactly the same sets are therefore adjacent. Any set contains either all or none of
such a *run*, so the run can be represented by a single row with its length.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.frames import (
    Columns,
    text_or_empty,
    iter_text_slices,
    with_computed_columns,
)
from ordermill.llm.words import ngram_hashes, word_hashes

# Shingles in roughly this many documents or more are spread across all buckets to avoid skew.
HOT_SHINGLE_DOCUMENTS = 50_000

_SHINGLES_PER_BUCKET = 2_000_000
_MIN_BUCKETS = 64
_MAX_HOT_SHINGLES = 2**22
_HOT_SAMPLE_HITS = 16
_HOT_BAND = 64
_PACKED_TEXT_BYTES = 2 * 2**20


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, and per-text offsets."""
    shingles, offsets = ngram_hashes(*word_hashes(texts), width)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = arrays.run_start_mask(shingles, arrays.row_numbers(offsets))
    return shingles[is_first], arrays.lengths_to_offsets(is_first)[offsets]


def with_set_ids(docs: DataFrame, text_col: str, width: int) -> DataFrame:
    """Add ``set_id``, which is the same for identical shingle sets, and the set's ``size``."""

    def compute_set_columns(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(texts, width)
        return {
            "set_id": arrays.to_arrow(_compute_set_ids(shingles, offsets)),
            "size": np.diff(offsets),
        }

    return with_computed_columns(
        docs, text_or_empty(text_col), compute_set_columns, "set_id long, size long"
    )


def find_shared_runs(
    docs: DataFrame, text_col: str, width: int, total_shingles: int, hot_threshold: int
) -> DataFrame:
    """Return ``set_id``, ``band``, ``run`` and ``length`` for each set's potentially shared runs.

    Most shingles occur in only one set and are dropped here. Hot shingles are not counted: each
    forms its own run and sorts last. The ordering does not affect the join result.
    """
    texts = docs.select(text_or_empty(text_col))
    num_buckets = max(_MIN_BUCKETS, math.ceil(total_shingles / _SHINGLES_PER_BUCKET))
    hot_threshold = max(hot_threshold, total_shingles // _MAX_HOT_SHINGLES)
    hot_shingles_bc = docs.sparkSession.sparkContext.broadcast(
        _detect_hot_shingles(texts, width, hot_threshold)
    )

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for text_slice in iter_text_slices(batches, _PACKED_TEXT_BYTES):
            shingles, offsets = compute_shingle_sets(text_slice.unique(), width)
            set_ids = np.repeat(_compute_set_ids(shingles, offsets), np.diff(offsets))
            partition_keys = np.where(
                _is_among(shingles, hot_shingles_bc.value), set_ids, shingles
            )
            yield arrays.pack_by_bucket(
                partition_keys % num_buckets, shingles=shingles, owners=set_ids
            )

    def find_runs(bucket: pa.Table) -> pa.Table:
        shingles, set_ids = (
            arrays.flatten_lists(c).view(np.uint64) for c in bucket.columns[1:]
        )
        return _build_bucket_runs(shingles, set_ids, hot_shingles_bc.value)

    return (
        texts.mapInArrow(
            partition_shingles, "bucket long, shingles array<long>, owners array<long>"
        )
        .groupBy("bucket")
        .applyInArrow(find_runs, "set_id long, band int, run long, length long")
        .repartition("set_id")
        .groupBy("set_id", "band", "run")
        .agg(F.sum("length").alias("length"))
    )


def _compute_set_ids(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return arrays.mix64(arrays.row_sums(shingles, offsets))


def _is_among(shingles: np.ndarray, hot_shingles: np.ndarray) -> np.ndarray:
    return arrays.lookup_sorted(
        shingles, hot_shingles, np.ones(len(hot_shingles), bool)
    )


def _detect_hot_shingles(
    texts: DataFrame, width: int, hot_threshold: int
) -> np.ndarray:
    """Detect hot shingles by sampling and return their sorted hashes (at most 32 MiB)."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_slice in iter_text_slices(batches):
            yield pa.record_batch(
                {"shingle": arrays.to_arrow(compute_shingle_sets(text_slice, width)[0])}
            )

    min_hits = min(_HOT_SAMPLE_HITS, hot_threshold)
    sample = texts.sample(min_hits / hot_threshold, seed=0)
    counts = (
        sample.mapInArrow(extract_shingles, "shingle long").groupBy("shingle").count()
    )
    hot_shingles = (
        counts.filter(F.col("count") >= min_hits)
        .select("shingle")
        .limit(_MAX_HOT_SHINGLES)
    )
    return np.sort(hot_shingles.toArrow()["shingle"].to_numpy().view(np.uint64))


def _build_bucket_runs(
    shingles: np.ndarray, set_ids: np.ndarray, hot_shingles: np.ndarray
) -> pa.Table:
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    counts = np.diff(arrays.run_offsets(sorted_shingles))
    candidate_indices = order[
        np.repeat(counts > 1, counts) | _is_among(sorted_shingles, hot_shingles)
    ]
    shingles, set_ids, _ = _count_pairs(
        shingles[candidate_indices], set_ids[candidate_indices]
    )

    offsets = arrays.run_offsets(shingles)
    set_counts = np.diff(offsets)
    is_hot = _is_among(shingles, hot_shingles)
    runs = np.where(
        is_hot, shingles, np.repeat(arrays.row_sums(set_ids, offsets), set_counts)
    )
    bands = np.where(
        is_hot, _HOT_BAND, np.repeat(np.log2(set_counts).astype(np.int32), set_counts)
    )
    is_shared = bands > 0
    unique_runs, first_indices = np.unique(runs[is_shared], return_index=True)
    runs, set_ids, lengths = _count_pairs(runs[is_shared], set_ids[is_shared])
    columns = {
        "set_id": set_ids,
        "band": arrays.lookup_sorted(
            runs, unique_runs, bands[is_shared][first_indices]
        ),
        "run": runs,
        "length": lengths,
    }
    return pa.table({name: arrays.to_arrow(values) for name, values in columns.items()})


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs of two columns in ascending order, with their counts."""
    order = np.lexsort((right, left))
    offsets = arrays.run_offsets(left[order], right[order])
    first_indices = order[offsets[:-1]]
    return left[first_indices], right[first_indices], np.diff(offsets)
