"""Scan one list of vectors for a batch of queries, evaluating as few dimensions as possible.

After a random rotation, the first d of D coordinates account for about d/D of any squared distance. A
candidate is pruned once its partial distance is well above that fraction of its distance
threshold (Gao and Long, "High-dimensional approximate nearest neighbor search", SIGMOD 2023).
"""

from typing import NamedTuple

import numpy as np

# Tolerance for float32 rounding error in distances, so that ties are not pruned.
_ROUNDING_TOLERANCE = 1e-4
# Above this fraction of active pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSITY_THRESHOLD = 1 / 16
_VALUES_PER_CHUNK = 1 << 20


class Vectors(NamedTuple):
    """Original vectors, their L2 norms, and their rotated unit vectors split into column blocks."""

    ids: np.ndarray
    originals: np.ndarray
    norms: np.ndarray
    blocks: list[np.ndarray]

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(
            self.ids[rows],
            self.originals[rows],
            self.norms[rows],
            [block[rows] for block in self.blocks],
        )


def rotate_vectors(
    ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, block_width: int
) -> Vectors:
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled_norms = np.linalg.norm(vectors / max_abs, axis=1, keepdims=True)
    unit_vectors = (vectors / max_abs / scaled_norms @ rotation).astype(np.float32)
    starts = range(0, len(rotation), block_width)
    blocks = [
        np.ascontiguousarray(unit_vectors[:, start : start + block_width])
        for start in starts
    ]
    return Vectors(ids, vectors, (max_abs * scaled_norms).ravel(), blocks)


def prune_candidates(
    queries: Vectors, min_scores: np.ndarray, candidates: Vectors, caution: float
) -> tuple[np.ndarray, ...]:
    """Return the (query, candidate) indices whose inner product may reach the query's minimum score.

    The false negative rate of each pruning test is roughly the probability that a standard normal
    variable exceeds `caution` * sqrt(2).
    """
    dims = np.cumsum([block.shape[1] for block in candidates.blocks])
    ratios = np.minimum(
        dims / dims[-1] * (1 + caution * np.sqrt(1 / dims - 1 / dims[-1])) ** 2, 1
    ).tolist()
    # For unit vectors, the squared distance is 2 - 2 * cosine similarity.
    with np.errstate(over="ignore"):
        min_cosines = np.clip(
            (min_scores / queries.norms)[:, None] / candidates.norms, -1e30, 2
        ).astype(np.float32)
    thresholds = 2 + _ROUNDING_TOLERANCE - 2 * min_cosines
    distances = np.zeros_like(thresholds)
    active = thresholds >= 0
    remaining_blocks = list(zip(queries.blocks, candidates.blocks, ratios, strict=True))
    while (
        remaining_blocks and np.count_nonzero(active) > _DENSITY_THRESHOLD * active.size
    ):
        query_block, candidate_block, ratio = remaining_blocks.pop(0)
        distances += (-2 * query_block) @ candidate_block.T
        distances += _squared_norms(query_block)[:, None]
        distances += _squared_norms(candidate_block)
        active &= distances <= thresholds * ratio
    rows, columns = np.nonzero(active)
    distances = distances[rows, columns]
    thresholds = thresholds[rows, columns]
    for query_block, candidate_block, ratio in remaining_blocks:
        distances += _squared_norms(query_block[rows] - candidate_block[columns])
        active = distances <= thresholds * ratio
        rows = rows[active]
        columns = columns[active]
        distances = distances[active]
        thresholds = thresholds[active]
    return rows, columns


def _squared_norms(matrix: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", matrix, matrix)


class TopKCandidates:
    """Running top `k` candidates per query, with the minimum scores (`floors`) that new candidates must reach."""

    def __init__(
        self, queries: Vectors, min_scores: np.ndarray, k: int, skip_own: bool
    ) -> None:
        self.floors = min_scores.copy()
        self._queries = queries
        self._k = k
        self._skip_own = skip_own
        self._rows = np.zeros(0, np.intp)
        self._ids = np.zeros(0, np.int64)
        self._scores = np.zeros(0)

    def offer(self, rows: np.ndarray, candidates: Vectors, columns: np.ndarray) -> None:
        """Score pairs exactly and update the top k. Unlike a matrix product, this always scores equal vectors equally."""
        if self._skip_own:
            is_not_self = self._queries.ids[rows] != candidates.ids[columns]
            rows, columns = rows[is_not_self], columns[is_not_self]
        if not len(rows):
            return
        step = max(_VALUES_PER_CHUNK // candidates.originals.shape[1], 1)
        scores = [
            (
                self._queries.originals[rows[i : i + step]]
                * candidates.originals[columns[i : i + step]]
            ).sum(axis=1)
            for i in range(0, len(rows), step)
        ]
        rows, ids = np.concatenate([self._rows, rows]), np.concatenate(
            [self._ids, candidates.ids[columns]]
        )
        scores = np.concatenate([self._scores, *scores])
        order = np.lexsort((ids, -scores, rows))
        ranks = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        top_k = order[ranks < self._k]
        kth_best = order[ranks == self._k - 1]
        self._rows, self._ids, self._scores = rows[top_k], ids[top_k], scores[top_k]
        self.floors[rows[kth_best]] = np.maximum(
            self.floors[rows[kth_best]], scores[kth_best]
        )

    def found(self) -> dict[str, np.ndarray]:
        return {
            "query_id": self._queries.ids[self._rows],
            "vec_id": self._ids,
            "score": self._scores,
        }
