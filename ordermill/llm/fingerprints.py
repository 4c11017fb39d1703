"""Document fingerprinting using locally consistent parsing (Mehlhorn, Sundar and Uhrig, 1997).

A text's bytes are split into short phrases by deterministic coin tossing (Cole and Vishkin, 1986).
Each phrase is hashed, and the hashes are parsed recursively until a single root hash remains. A
phrase boundary depends only on a few neighbouring symbols, so a passage yields the same phrases
wherever it occurs, apart from a few at its ends. Two texts therefore share hashes in proportion to
the passages they have in common.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm import arrays
from ordermill.llm.frames import Columns, text_or_empty, with_computed_columns
from ordermill.llm.words import utf8_bytes

SKETCH_SIZE = 64

# First-level phrases are only about three bytes long, so any two texts in a language share them.
_MIN_SKETCH_LEVEL = 2
# Four rounds successively reduce 64-bit symbols to labels below 128, 14, 8 and 6.
_COIN_TOSS_ROUNDS = 4
_SLICE_BYTES = 2**18


def with_fingerprints(
    docs: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    names: int = SKETCH_SIZE,
) -> DataFrame:
    """Add a fingerprint: the root hash and ``names`` smallest phrase hashes, as dot-separated hex.

    Identical texts have identical fingerprints, and different texts have different root hashes
    barring a 64-bit hash collision. Null text is treated as an empty string.
    """

    def fingerprint_texts(texts: pa.Array) -> Columns:
        return {output_col: pa.array(compute_fingerprints(texts, names), pa.string())}

    return with_computed_columns(
        docs,
        text_or_empty(text_col),
        fingerprint_texts,
        f"`{output_col}` string",
        _SLICE_BYTES,
    )


def estimate_similarity(
    left: Column | str, right: Column | str, names: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' phrase sets from their fingerprints.

    The smallest hashes in the union of the two sketches are a uniform sample of all their phrases.
    """
    a, b = (
        F.slice(F.split(fingerprint, r"\."), 2, names) for fingerprint in (left, right)
    )
    sample = F.slice(F.sort_array(F.array_union(a, b)), 1, names)
    return F.size(F.array_intersect(sample, F.array_intersect(a, b))) / F.size(sample)


def compute_fingerprints(texts: pa.Array, names: int = SKETCH_SIZE) -> list[str]:
    """Return the fingerprint of each text. ``texts`` must not contain nulls."""
    root_hashes = np.zeros(len(texts), np.uint64)
    entries = []
    for level, (phrase_hashes, text_indices) in enumerate(
        parse_phrase_levels(texts), start=1
    ):
        root_hashes[text_indices] = phrase_hashes
        if level >= _MIN_SKETCH_LEVEL:
            entries.append(text_indices.astype(np.uint64) << 32 | phrase_hashes >> 32)
    entries.append(np.arange(len(texts), dtype=np.uint64) << 32 | root_hashes >> 32)
    sorted_keys = np.sort(np.concatenate(entries))
    sorted_keys = sorted_keys[arrays.run_start_mask(sorted_keys)]
    sketches = np.split(
        sorted_keys.astype(">u4"), arrays.run_offsets(sorted_keys >> 32)[1:-1]
    )
    return [
        f"{root_hash:016x}.{sketch[:names].tobytes().hex('.', 4)}"
        for root_hash, sketch in zip(root_hashes.tolist(), sketches)
    ]


def parse_phrase_levels(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each level's phrase hashes in text order, with the index of each phrase's text.

    A text is excluded from later levels once it has been reduced to its root hash.
    """
    data, offsets = utf8_bytes(texts)
    symbols = data.astype(np.uint64)
    text_indices = arrays.row_numbers(offsets).astype(np.int32)
    while len(symbols):
        symbols, text_indices = _collapse_runs(symbols, text_indices)
        is_text_start = arrays.run_start_mask(text_indices)
        starts = np.flatnonzero(is_text_start | _find_landmarks(symbols, is_text_start))
        offsets = np.append(starts, len(symbols))
        positions = arrays.concat_ranges(1, np.diff(offsets)).view(np.uint64)
        symbols = arrays.row_sums(
            arrays.mix64(symbols + positions * arrays.GOLDEN_GAMMA), offsets
        )
        text_indices = text_indices[starts]
        yield symbols, text_indices
        is_text_start = arrays.run_start_mask(text_indices)
        is_root = is_text_start & np.roll(is_text_start, -1)
        symbols = symbols[~is_root]
        text_indices = text_indices[~is_root]


def _collapse_runs(
    symbols: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of a symbol into a new symbol, as coin tossing needs unequal neighbours."""
    offsets = arrays.run_offsets(symbols, text_indices)
    symbols = symbols[offsets[:-1]]
    lengths = np.diff(offsets).view(np.uint64)
    runs = np.flatnonzero(lengths > 1)
    symbols[runs] = arrays.mix64(symbols[runs] + arrays.mix64(lengths[runs]))
    return symbols, text_indices[offsets[:-1]]


def _find_landmarks(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of symbols whose label is a local maximum. These are two to ten symbols apart.

    Each coin-tossing round replaces a label with the index of its lowest bit that differs from its
    left neighbour's, followed by that bit's value. Adjacent labels stay distinct while the label
    range shrinks logarithmically.
    """
    labels = symbols
    text_starts = np.flatnonzero(is_text_start)
    for _ in range(_COIN_TOSS_ROUNDS):
        differing_bits = labels ^ np.roll(labels, 1)
        differing_bits[text_starts] = 1
        lowest_bit = differing_bits & -differing_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    return is_local_max & ~np.roll(is_text_start, -1)
