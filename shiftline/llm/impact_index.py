"""An impact-ordered index for exact inner-product search with score-at-a-time evaluation.

Based on Anh and Moffat, "Pruned query evaluation using pre-computed impacts" (2006). Each dimension
has one posting list for positive values and one for negative values. Each list is split into
segments of equal quantised magnitude. A query scans the segments of all lists in descending impact
order and terminates early once the score bounds leave only a few top-k candidates.
"""

import numpy as np

from shiftline.llm.runtime import lengths_to_offsets, concat_ranges

LEVELS = 64

_CHECKPOINTS = (0.15, 0.4, 0.55, 0.65, 0.75, 0.85)
_RESCORED_SHARE = 1 / 16
_LONG = np.iinfo(np.int64)


class ImpactIndex:
    """Inverted index over ``vectors`` of integer-valued doubles, identified by ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._largest = np.abs(vectors).max(axis=0)
        step_sizes = np.floor(self._largest / LEVELS) + 1
        rows, dims = np.nonzero(vectors)
        values = vectors[rows, dims]
        levels = np.minimum(np.abs(values) / step_sizes[dims], LEVELS - 1).astype(
            np.int64
        )
        segments = (2 * dims + (values < 0)) * LEVELS + levels
        segments = segments.astype(np.min_scalar_type(segments.max(initial=0)))
        order = np.argsort(segments, stable=True)
        self._postings = rows[order]
        values = values[order]
        sizes = np.bincount(segments)
        self._dim = np.flatnonzero(sizes) // (2 * LEVELS)
        self._sizes = sizes[sizes > 0]
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        self._low = np.minimum.reduceat(values, self._starts)
        self._high = np.maximum.reduceat(values, self._starts)
        self.postings_read = 0

    def search(
        self, query: np.ndarray, k: int, skip_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` vectors, breaking ties by ascending id."""
        rows = self._possible_members(query, k, self._ids != skip_id)
        scores = self._exact_scores(rows, query)
        top_k = np.lexsort((self._ids[rows], ~scores))[:k]
        return self._ids[rows[top_k]], scores[top_k]

    def _possible_members(
        self, query: np.ndarray, k: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return candidate rows guaranteed to include the top ``k``.

        Each accumulator sums the maximum contribution of its postings. Unread postings contribute
        at most the best unread segment of each dimension. The lowest exact score among the current
        top ``k`` is a lower bound on the final k-th score, so rows that cannot reach it are pruned.
        """
        max_abs_score = np.abs(query) @ self._largest
        if np.count_nonzero(eligible) <= k or max_abs_score >= _LONG.max / 2:
            return np.flatnonzero(eligible)
        impacts = np.maximum(
            query[self._dim] * self._low, query[self._dim] * self._high
        )
        order = np.argsort(-np.abs(impacts))[: np.count_nonzero(impacts)]
        cumulative_sizes = np.cumsum(self._sizes[order])
        stops = np.searchsorted(
            cumulative_sizes, np.multiply(_CHECKPOINTS, cumulative_sizes.max(initial=0))
        )

        bounds = np.where(eligible, 0.0, -np.inf)
        for start, stop in zip([0, *stops], [*stops, len(order)]):
            segments = order[start:stop]
            unread_segments = order[stop:]
            sizes = self._sizes[segments]
            rows = self._postings[concat_ranges(self._starts[segments], sizes)]
            bounds += np.bincount(
                rows, np.repeat(impacts[segments], sizes), len(bounds)
            )
            self.postings_read += len(rows)

            max_remaining_impacts = np.zeros(len(query))
            np.maximum.at(
                max_remaining_impacts,
                self._dim[unread_segments],
                impacts[unread_segments],
            )
            threshold = self._exact_scores(
                np.argpartition(bounds, -k)[-k:], query
            ).min()
            # The last term allows for floating-point rounding error above 2**53.
            candidates = np.flatnonzero(
                bounds >= threshold - max_remaining_impacts.sum() - 1e-9 * max_abs_score
            )
            if len(candidates) <= max(k, _RESCORED_SHARE * len(bounds)):
                break
        return candidates

    def _exact_scores(self, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
        if np.abs(query) @ self._largest < 2**52:
            return (self._vectors[rows] @ query).astype(np.int64)
        to_python_int = np.frompyfunc(int, 1, 1)
        scores = to_python_int(self._vectors[rows]) @ to_python_int(query)
        return np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
