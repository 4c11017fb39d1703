"""Multiprobe p-stable LSH (Datar et al., 2004; Lv et al., 2007) and exact cosine search in NumPy.

Each hash table projects a unit vector onto several Gaussian directions and quantizes each
projection into fixed-width slots, which together form the bucket key. For unit vectors, Euclidean
distance and cosine similarity give the same ranking. A neighbour outside the query's bucket most
likely lies across the slot boundaries closest to the query, so those buckets are probed first.
"""

from dataclasses import dataclass

import numpy as np

from ordermill.llm.arrays import concat_ranges, run_offsets

# Matrix products may round differently from row to row; this margin is well above that error.
_ROUNDING_MARGIN = 1e-9
_RERANK_BATCH_SIZE = 2**13


@dataclass(frozen=True)
class HashTables:
    """LSH parameters per table and projection: direction, shift, and the slot's weight in the key."""

    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    width: float

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, projections: int, seed: int
    ) -> "HashTables":
        """Generate random hash tables with a slot width of 1."""
        rng = np.random.default_rng(seed)
        shape = (tables, projections)
        weights = rng.integers(-(2**63), 2**63, shape, np.int64)
        return cls(
            rng.normal(size=(*shape, dimensions)), rng.random(shape), weights, 1.0
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table. Keys differ across tables."""
        return self._keys(np.floor(self._positions(vectors)))

    def probes(self, vectors: np.ndarray, probe_count: int) -> np.ndarray:
        """Return the ``probe_count`` most likely neighbour buckets per vector and table, best first.

        A bucket's cost is the sum of squared distances to the boundaries crossed. Costs are
        additive, so pruning to the lowest costs after each projection still finds the global best.
        """
        positions = self._positions(vectors)
        slots = np.floor(positions)
        keys = self._keys(slots)[..., None]
        costs = np.zeros(keys.shape)
        for projection in range(self.weights.shape[1]):
            lower_dist = (positions - slots)[..., [projection]]
            key_step = self.weights[:, [projection]]
            costs = np.concatenate(
                [costs, costs + lower_dist**2, costs + (1 - lower_dist) ** 2], axis=-1
            )
            keys = np.concatenate([keys, keys - key_step, keys + key_step], axis=-1)
            top_idx = np.argsort(costs, axis=-1, kind="stable")[..., :probe_count]
            costs, keys = (
                np.take_along_axis(values, top_idx, axis=-1) for values in (costs, keys)
            )
        return keys

    def _positions(self, vectors: np.ndarray) -> np.ndarray:
        projected = np.einsum("nd,tpd->ntp", _l2_normalize(vectors), self.directions)
        return projected / self.width + self.shifts

    def _keys(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) * self.weights).sum(axis=-1) + np.arange(
            len(self.weights)
        )


def find_k_nearest(
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidate_ids: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, candidate index and cosine similarity for each query's top ``k`` matches.

    Candidates with the query's own id are excluded. A matrix product selects a shortlist, which is
    then rescored pair by pair so that identical vectors tie exactly, within and across tasks. Ties
    go to the smaller id.
    """
    approx_scores = _l2_normalize(queries) @ _l2_normalize(candidates).T
    approx_scores[query_ids[:, None] == candidate_ids] = -np.inf
    kth = max(len(candidate_ids) - k, 0)
    cutoff = np.partition(approx_scores, kth, axis=1)[:, [kth]]
    query_idx, match_idx = np.nonzero(approx_scores > cutoff - _ROUNDING_MARGIN)
    batches = np.array_split(
        np.arange(len(match_idx)), len(match_idx) // _RERANK_BATCH_SIZE + 1
    )
    scores = np.concatenate(
        [
            _cosine_similarities(queries[query_idx[idx]], candidates[match_idx[idx]])
            for idx in batches
        ]
    )
    top_idx = top_k_per_query(query_idx, candidate_ids[match_idx], scores, k)
    return query_idx[top_idx], match_idx[top_idx], scores[top_idx]


def top_k_per_query(
    query_ids: np.ndarray, candidate_ids: np.ndarray, scores: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each query's top ``k`` candidates after deduplication."""
    sort_idx = np.lexsort((candidate_ids, -scores, query_ids))
    sort_idx = sort_idx[run_offsets(query_ids[sort_idx], candidate_ids[sort_idx])[:-1]]
    return sort_idx[concat_ranges(0, np.diff(run_offsets(query_ids[sort_idx]))) < k]


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to double and scale by a power of two, keeping squares finite and cosines unchanged."""
    doubles = vectors.astype(float)
    return np.ldexp(doubles, -np.frexp(np.abs(doubles).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a, b = _rescale(left), _rescale(right)
    return (a * b).sum(axis=1) / (np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1))
