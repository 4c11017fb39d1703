"""Vectorized extraction of bytes, code points, word hashes and n-gram hashes from Arrow text."""

import numpy as np
import pyarrow as pa

from ordermill.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and per-text offsets. ``texts`` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def python_strings(texts: pa.Array) -> list[str]:
    """Decode texts to strings, replacing invalid UTF-8 with U+FFFD. Nulls are not supported."""
    return [
        raw.decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """Replace invalid UTF-8 with U+FFFD. ``texts`` must not contain nulls."""
    try:
        return texts.cast(pa.large_binary()).cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array(python_strings(texts), pa.large_string())


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and per-text offsets. ``texts`` must not contain nulls."""
    strings = python_strings(texts)
    points = np.frombuffer("".join(strings).encode("utf-32-le"), "<u4")
    return points, lengths_to_offsets(np.fromiter(map(len, strings), np.int64))


def word_hashes(
    texts: pa.Array, fold_case: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes and per-text offsets. ``fold_case`` lowercases ASCII only."""
    data, offsets = utf8_bytes(texts)
    if fold_case:
        data = data + (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    return _span_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def ngram_hashes(
    symbols: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each row's n-grams of ``width`` symbols, and per-row offsets.

    A row shorter than ``width`` yields a single n-gram, and an empty row yields none.
    """
    lengths = np.diff(offsets)
    padded = np.insert(symbols, np.repeat(offsets[1:], width - 1), 0)
    num_windows = max(len(padded) - width + 1, 0)
    hashes = np.full(num_windows, width, np.uint64)
    for shift in range(width):
        hashes *= GOLDEN_GAMMA
        hashes += padded[shift : shift + num_windows]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    padded_starts = offsets[:-1] + np.arange(len(lengths)) * (width - 1)
    return mix64(hashes[concat_ranges(padded_starts, counts)]), lengths_to_offsets(
        counts
    )


def _span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte blocks, mixing in each block's distance from the span's end."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_starts = np.repeat(starts, block_counts) + 8 * concat_ranges(0, block_counts)
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    block_values = uint64_windows[block_starts] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return row_sums(
        mix64(mix64(block_values) + remaining_bytes * GOLDEN_GAMMA),
        lengths_to_offsets(block_counts),
    )
