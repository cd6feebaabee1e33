"""A balanced kd-tree for low-dimensional points."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class KdTree(NamedTuple):
    """A kd-tree stored as arrays of internal node splits, in level order, and leaves.

    Attributes:
        axes: The split axis of each internal node.
        cuts: The split value of each internal node.
        members: The point indices in each leaf, padded with -1.
        lows: The lower corner of each leaf's bounding box. The boxes cover the entire space.
        highs: The upper corner of each leaf's bounding box.
    """

    axes: np.ndarray
    cuts: np.ndarray
    members: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """For each point, return the index of a leaf whose bounding box contains it."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.axes).bit_length()):
            is_right = (
                points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes]
            )
            nodes = 2 * nodes + 1 + is_right
        return nodes - len(self.axes)

    def box_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        deltas = np.clip(points[:, None], self.lows, self.highs) - points[:, None]
        return np.einsum("pla,pla->pl", deltas, deltas)


def build_tree(points: np.ndarray, leaf_size: int) -> KdTree:
    """Build a kd-tree by repeatedly splitting at the median of the widest axis.

    Splitting stops once no leaf exceeds ``leaf_size``, which must be at least 2.
    """
    leaves = [np.arange(len(points))]
    axes = []
    split_values = []
    lows, highs = (
        np.full((1, points.shape[1]), bound, points.dtype)
        for bound in (-np.inf, np.inf)
    )
    while len(leaves[0]) > leaf_size:
        lows = lows.repeat(2, axis=0)
        highs = highs.repeat(2, axis=0)
        children = []
        for indices in leaves:
            axis = np.ptp(points[indices], axis=0).argmax()
            left, right = np.array_split(indices[points[indices, axis].argsort()], 2)
            axes.append(axis)
            split_values.append(points[right[0], axis])
            highs[len(children), axis] = lows[len(children) + 1, axis] = split_values[
                -1
            ]
            children += [left, right]
        leaves = children
    members = np.full((len(leaves), len(leaves[0])), -1)
    for row, indices in zip(members, leaves):
        row[: len(indices)] = indices
    return KdTree(
        np.array(axes, np.int64), np.array(split_values), members, lows, highs
    )
