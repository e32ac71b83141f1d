"""Score many small trees at once using leaf bitmasks instead of tree traversal.

Each tree has a bitmask with one bit per leaf. A split that sends a row right clears the leaves of
its left subtree, and the row's exit leaf is the leftmost one remaining. The combined mask of all
splits on a feature depends only on the threshold interval the value is in, so it is precomputed.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

MAX_LEAVES = 64

_ALL_LEAVES_MASK = np.uint64(2**MAX_LEAVES - 1)
# Small enough for a chunk's bitmasks to fit in the CPU cache.
_CHUNK_ROWS = 1024


class Split(NamedTuple):
    """A split that routes values of feature ``source`` in ``[low, high]`` to ``left_leaves``."""

    source: int
    low: float
    high: float
    missing_left: bool
    left_leaves: range


class BitmaskTreeScorer:
    """Scores a group of trees, each given as its splits and its left-to-right leaf values."""

    def __init__(self, trees: Sequence[tuple[Sequence[Split], Sequence[float]]]):
        self._leaf_values = np.zeros((len(trees), MAX_LEAVES))
        splits_by_feature = defaultdict(list)
        for tree_idx, (splits, leaves) in enumerate(trees):
            self._leaf_values[tree_idx, : len(leaves)] = leaves
            for split in splits:
                splits_by_feature[split.source].append((tree_idx, split))
        self._tables = {
            feature: self._table(splits)
            for feature, splits in splits_by_feature.items()
        }

    def add_outputs(self, values: np.ndarray, totals: np.ndarray) -> None:
        """Add each tree's leaf value to ``totals`` in place, in tree order.

        ``values`` has one row per feature, and each value must be finite or NaN.
        """
        tree_offsets = np.arange(0, self._leaf_values.size, MAX_LEAVES)
        for start in range(0, len(totals), _CHUNK_ROWS):
            chunk = slice(start, start + _CHUNK_ROWS)
            chunk_totals = totals[chunk]
            leaf_bits = np.full(
                (len(chunk_totals), len(tree_offsets)), _ALL_LEAVES_MASK
            )
            for feature, (edges, masks) in self._tables.items():
                leaf_bits &= masks.take(
                    edges.searchsorted(values[feature, chunk]), axis=0, mode="wrap"
                )
            lowest_bit = (leaf_bits & -leaf_bits).view(np.int64).astype(np.float32)
            # The index of a single set bit equals the exponent of its float representation.
            leaf_idx = (lowest_bit.view(np.int32) >> 23 & 0xFF) + (tree_offsets - 127)
            for tree_outputs in self._leaf_values.take(leaf_idx, mode="wrap").T:
                chunk_totals += tree_outputs

    def _table(
        self, splits: Sequence[tuple[int, Split]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a feature's upper bin edges and reachable-leaf masks; the last bin is for NaN."""
        bounds = np.array([(split.low, split.high) for _, split in splits])
        edges = np.concatenate([np.nextafter(bounds[:, 0], -np.inf), bounds[:, 1]])
        edges = np.unique(np.append(edges[np.isfinite(edges)], np.finfo(float).max))
        masks = np.full((len(self._leaf_values), len(edges) + 1), _ALL_LEAVES_MASK)
        for tree_idx, (_, low, high, missing_left, left_leaves) in splits:
            bin_values = np.append(edges, np.nan if missing_left else np.inf)
            left_mask = np.uint64(2**left_leaves.stop - 2**left_leaves.start)
            masks[tree_idx, (bin_values > high) | (bin_values < low)] &= ~left_mask
        return edges, masks.T.copy()
