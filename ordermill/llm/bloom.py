"""A log-frequency Bloom filter (Talbot and Osborne, 2007), split into independent shards.

Each count is quantized to a *level* on a logarithmic scale, and its key is inserted once per level
up to that one. A lookup probes levels 1, 2, ... until the first miss. Levels are never
underestimated, and each additional level of overestimation is about 100 times less likely.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import count

import numpy as np

from ordermill.llm.arrays import mix64, lengths_to_offsets

# Each entry sets one of these five-bit masks in one 64-bit word, so a probe needs one memory read.
_BIT_MASKS = np.bitwise_or.reduce(
    np.uint64(1) << (mix64(np.arange(5 * 2**16, dtype=np.uint64)) & 63).reshape(5, -1)
)


@dataclass(frozen=True)
class LogScale:
    """Quantization levels starting at the powers of ``base``, rounded up. Level 0 is count 0."""

    base: float

    def __post_init__(self) -> None:
        if self.base <= 1:
            raise ValueError("The base of a logarithmic scale must be above 1")

    @property
    def floors(self) -> np.ndarray:
        """The minimum count of each level, starting at level 1."""
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**63, self.base) + 1))
        )

    def levels(self, counts: np.ndarray) -> np.ndarray:
        """Quantize each count to its level."""
        return np.searchsorted(self.floors, counts, side="right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate each level's count as the geometric mean of its lower and upper bounds."""
        lower_bounds = self.floors
        return np.append(0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1)))[levels]


@dataclass(frozen=True)
class LogFrequencyFilter:
    """A filter of n shards, stored as 64-bit ``words`` and per-shard ``offsets``.

    Key k maps to shard k mod n.
    """

    words: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_shards(cls, shards: Iterable[bytes]) -> "LogFrequencyFilter":
        """Build a filter from ``build_shard`` outputs, which must be in shard order."""
        buffer, lengths = bytearray(), []
        for shard in shards:
            buffer += shard
            lengths.append(len(shard) // 8)
        return cls(
            np.frombuffer(buffer, np.uint64), lengths_to_offsets(np.array(lengths))
        )

    def levels(self, keys: np.ndarray, highest: int) -> np.ndarray:
        """Return each key's level: the number of consecutive probe hits, capped at ``highest``."""
        shard_ids = (keys % (len(self.offsets) - 1)).view(np.int64)
        starts, sizes = (
            self.offsets[shard_ids],
            np.diff(self.offsets).view(np.uint64)[shard_ids],
        )
        levels, active_indices = np.zeros(len(keys), np.int32), np.arange(len(keys))
        for level in range(1, highest + 1):
            word_indices, masks = _locate_entry(keys, level, sizes)
            hits = np.flatnonzero(
                self.words.take(starts + word_indices) & masks == masks
            )
            if not len(hits):
                break
            keys, starts, sizes, active_indices = (
                array.take(hits) for array in (keys, starts, sizes, active_indices)
            )
            levels[active_indices] = level
        return levels


def build_shard(keys: np.ndarray, levels: np.ndarray, bits_per_entry: int) -> bytes:
    """Build a shard sized for its entries, so the false positive rate is corpus-independent."""
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in count(1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        if not len(keys):
            break
        np.bitwise_or.at(words, *_locate_entry(keys, level, len(words)))
    return words.tobytes()


def _locate_entry(
    keys: np.ndarray, level: int, shard_sizes: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index within its shard and its bit mask for the given level."""
    hashes = mix64(keys + level)
    word_indices = (hashes >> 32) * shard_sizes >> 32
    return word_indices.view(np.int64), _BIT_MASKS.take(hashes.astype(np.uint16))
