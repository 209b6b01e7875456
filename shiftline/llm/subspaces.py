"""Geometry for the pigeonhole similarity join: rotated subspaces, grid cells and range checks.

Unit vectors with cosine similarity of at least ``t`` have a squared distance of at most ``2 - 2t``.
A rotation preserves that distance and spreads it across the coordinates. Of ``m`` equal-sized
blocks, at least one then contributes no more than ``1/m`` of it, so a range join in each block
finds every such pair.

Rotated coordinates are quantized to small integers, and the distance budget is widened to cover
the rounding error. All sums stay below 2**24, where float32 is exact, so every task gets the same
result for a given pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

from shiftline.llm.vectors import normalize_rows

_SCALE = 1024
_LEAF_ROWS = 256
_CANDIDATE_BATCH_SIZE = 2048
_DENSE_SHARE = 0.04


class Points(NamedTuple):
    """Original vectors, their float32 unit vectors, and rotated coordinates by block and axis."""

    vectors: np.ndarray
    units: np.ndarray
    blocks: np.ndarray


@dataclass(frozen=True)
class Subspaces:
    """A rotated space split into ``n_blocks`` blocks of ``block_dims`` dimensions.

    Used to find pairs with cosine similarity of at least ``threshold``.
    """

    n_blocks: int
    block_dims: int
    threshold: float
    seed: int = 0

    @property
    def width(self) -> int:
        """Total number of dimensions."""
        return self.n_blocks * self.block_dims

    @cached_property
    def budget(self) -> int:
        """Squared-distance threshold per block, in quantized coordinates."""
        radius = _SCALE * np.sqrt(max(2 - 2 * self.threshold, 0) / self.n_blocks)
        return int((radius + np.sqrt(self.block_dims)) ** 2) + 1

    @cached_property
    def _rotation(self) -> np.ndarray:
        return np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(self.width,) * 2)
        )[0]

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Rotate unit vectors and quantize their coordinates to int16."""
        return np.rint(_SCALE * unit_vectors @ self._rotation).astype(np.int16)

    def cells_in_reach(
        self, coordinates: np.ndarray, splits: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (row, cell, is_home) for each point's own cell and higher-numbered cells in range.

        ``splits`` holds the cell boundaries on the leading axes of one block. When two nearby
        points fall in different cells, the one in the lower-numbered cell is replicated to the
        other's cell, so the pair is compared exactly once.
        """
        rows = np.arange(len(coordinates))
        cells = np.zeros_like(rows)
        home_cells = np.zeros_like(rows)
        sq_dists = np.zeros(len(rows))
        for values, axis_splits in zip(coordinates.T, splits):
            edges = np.concatenate([[-np.inf], axis_splits, [np.inf]])
            home_cells = home_cells * (len(edges) - 1) + np.searchsorted(
                axis_splits, values
            )
            row_values = values[rows, None]
            next_sq_dists = (
                sq_dists[:, None]
                + (row_values - np.clip(row_values, edges[:-1], edges[1:])) ** 2
            )
            next_cells = cells[:, None] * (len(edges) - 1) + np.arange(len(edges) - 1)
            keep_mask = (next_sq_dists <= self.budget) & (
                next_cells >= home_cells[rows, None]
            )
            rows = rows[np.nonzero(keep_mask)[0]]
            cells = next_cells[keep_mask]
            sq_dists = next_sq_dists[keep_mask]
        return rows, cells, cells == home_cells[rows]

    def points(self, vectors: np.ndarray, rotated: np.ndarray) -> Points:
        """Build the input to :meth:`links` from ``vectors`` and their :meth:`rotate` output."""
        chunks = np.array_split(vectors, len(vectors) // _CANDIDATE_BATCH_SIZE + 1)
        unit_vectors = np.concatenate(
            [normalize_rows(chunk).astype(np.float32) for chunk in chunks]
        )
        return Points(
            vectors, unit_vectors, rotated.reshape(len(vectors), self.n_blocks, -1)
        )

    def links(
        self,
        points: Points,
        block: int,
        left: np.ndarray,
        right: np.ndarray | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield similar row pairs for which ``block`` is the first block within the budget.

        ``left`` is split into k-d tree leaves, and each leaf is compared only with the rows of
        ``right`` in range of its bounding box. If ``right`` is None, ``left`` is self-joined and
        each pair is compared once.
        """
        coordinates = points.blocks[:, block].astype(np.float32)
        leaves = list(_split_into_leaves(coordinates, left))
        right_rows = np.concatenate([left[:0], *leaves]) if right is None else right
        right_coords = coordinates[right_rows].T.copy()
        targets = _as_targets(coordinates)
        offset = 0
        for rows in leaves:
            leaf_coords = coordinates[rows].T
            remaining = right_coords[:, offset:]
            deltas = remaining - remaining.clip(
                leaf_coords.min(axis=1)[:, None], leaf_coords.max(axis=1)[:, None]
            )
            nearby_rows = right_rows[offset:][
                np.einsum("ij,ij->j", deltas, deltas) <= self.budget
            ]
            probes = _as_probes(coordinates[rows])
            for start in range(0, len(nearby_rows), _CANDIDATE_BATCH_SIZE):
                candidates = nearby_rows[start : start + _CANDIDATE_BATCH_SIZE]
                in_range = probes @ targets.take(candidates, axis=0).T <= self.budget
                if right is None and start == 0:
                    in_range[:, : len(rows)] &= ~np.tri(len(rows), dtype=bool)
                yield self._verified(points, block, rows, candidates, in_range)
            offset += len(rows) if right is None else 0

    def _verified(
        self,
        points: Points,
        block: int,
        rows: np.ndarray,
        candidates: np.ndarray,
        in_range: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``in_range`` pairs that meet the threshold and match in no earlier block."""
        vectors, unit_vectors, blocks = points
        earlier_blocks = list(range(block))
        # Among near duplicates most pairs are in range, so dense matrix products are faster than
        # gathering individual rows.
        while (
            earlier_blocks and np.count_nonzero(in_range) > _DENSE_SHARE * in_range.size
        ):
            coordinates = blocks[:, earlier_blocks.pop()]
            left = coordinates[rows].astype(np.float32)
            right = coordinates[candidates].astype(np.float32)
            in_range &= _as_probes(left) @ _as_targets(right).T > self.budget
        pairs = np.flatnonzero(in_range)
        i = rows[pairs // len(candidates)]
        j = candidates[pairs % len(candidates)]
        if len(pairs) > _DENSE_SHARE * in_range.size:
            cosines = (unit_vectors[rows] @ unit_vectors[candidates].T).take(pairs)
        else:
            cosines = np.vecdot(
                unit_vectors.take(i, axis=0), unit_vectors.take(j, axis=0)
            )

        # Recompute in float64 wherever float32 rounding error could change the result.
        cosines = cosines.astype(np.float64)
        if len(
            borderline := np.flatnonzero(
                np.abs(cosines - self.threshold) < self.width * 2.0**-22
            )
        ):
            left = normalize_rows(vectors[i[borderline]])
            right = normalize_rows(vectors[j[borderline]])
            cosines[borderline] = np.vecdot(left, right)
        i = i[cosines >= self.threshold]
        j = j[cosines >= self.threshold]
        deltas = (
            blocks[i][:, earlier_blocks].astype(np.int32) - blocks[j][:, earlier_blocks]
        )
        is_new = (np.vecdot(deltas, deltas) > self.budget).all(axis=1)
        return i[is_new], j[is_new]


def _split_into_leaves(
    coordinates: np.ndarray, rows: np.ndarray
) -> Iterator[np.ndarray]:
    """Recursively bisect ``rows`` on the highest-variance axis until each part fits in a leaf."""
    if len(rows) > _LEAF_ROWS:
        node_coords = coordinates[rows]
        order = np.argpartition(
            node_coords[:, node_coords.var(axis=0).argmax()], len(rows) // 2
        )
        for half in np.array_split(rows[order], 2):
            yield from _split_into_leaves(coordinates, half)
    elif len(rows):
        yield rows


def _as_probes(points: np.ndarray) -> np.ndarray:
    """Augment points so that dot products with :func:`_as_targets` rows are squared distances."""
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    return np.hstack([-2 * points, sq_norms, np.ones_like(sq_norms)])


def _as_targets(points: np.ndarray) -> np.ndarray:
    sq_norms = (points**2).sum(axis=1, keepdims=True)
    return np.hstack([points, np.ones_like(sq_norms), sq_norms])
