"""Reduce each task's edges to a spanning forest to avoid emitting all pairs in dense groups."""

import numpy as np


class UnionFind:
    """Vectorised union-find over the nodes ``0`` to ``size - 1``."""

    def __init__(self, size: int):
        self._root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the components containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while True:
            left, right = self._root[left], self._root[right]
            roots_differ = left != right
            if not roots_differ.any():
                return
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._root[self._root], self._root
            ):
                self._root = grandparents

    @property
    def roots(self) -> np.ndarray:
        """The root of each node, which is the smallest node in its component."""
        return self._root
