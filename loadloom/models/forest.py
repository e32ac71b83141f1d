"""Vectorised evaluation of stored regression trees over an Arrow batch, inside a task."""

from collections.abc import Mapping, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.models.leaf_sieve import MAX_LEAVES, BitmaskTreeScorer, Split
from loadloom.schema import MODEL_INPUT_COLS, STATE_COL

Inputs = Mapping[str, pa.Array | np.ndarray]

# A scorer's lookup tables grow quadratically with its tree count, and take up to 2 MB at this size.
_TREES_PER_SCORER = 64
_MAX_SCORERS = 16


def to_float_array(values: pa.Array | np.ndarray) -> np.ndarray:
    """Convert values to a float64 NumPy array, mapping nulls to NaN."""
    if isinstance(values, pa.Array):
        values = values.to_numpy(zero_copy_only=False)
    return values.astype(float, copy=False)


def _to_index_array(values: pa.Array) -> np.ndarray:
    return values.fill_null(0).to_numpy().astype(np.intp)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]`` for indices known to be in range; ``wrap`` is the fastest mode."""
    return values.take(indices, mode="wrap")


class Forest:
    """Tree ensembles, each a list of node lists, flattened into arrays with one entry per node."""

    def __init__(
        self, models: pa.ListArray, input_names: Sequence[str] = MODEL_INPUT_COLS
    ):
        self._input_names = input_names
        trees = models.flatten()
        field = trees.flatten().field
        node_counts = _to_index_array(trees.value_lengths())
        self._tree_counts = _to_index_array(models.value_lengths())
        self._first_trees = np.cumsum(self._tree_counts) - self._tree_counts
        self._roots = np.cumsum(node_counts) - node_counts
        self._is_split = field("feature").is_valid().to_numpy(zero_copy_only=False)
        self._leaf_values = to_float_array(field("leaf_value"))
        self._categories = field("category").drop_null().unique()

        # Each split sends a range of values left. For a state split, that is one category index.
        feature_idx = _to_index_array(
            pc.index_in(field("feature"), pa.array(input_names))
        )
        is_state_split = feature_idx == input_names.index(STATE_COL)
        category_idx = to_float_array(pc.index_in(field("category"), self._categories))
        threshold = np.minimum(to_float_array(field("threshold")), np.finfo(float).max)
        self._lows = np.where(is_state_split, category_idx, -np.inf)
        self._highs = np.where(is_state_split, category_idx, threshold)
        missing_left = (
            field("missing_left").fill_null(True).to_numpy(zero_copy_only=False)
        )
        self._columns = np.where(
            missing_left, feature_idx, feature_idx + len(input_names)
        )

        # Leaves point to themselves, so rows that reach a leaf early stay there.
        children = np.column_stack(
            [_to_index_array(field("left_node")), _to_index_array(field("right_node"))]
        )
        is_out_of_bounds = (children < 0) | (
            children >= np.repeat(node_counts, node_counts)[:, None]
        )
        if is_out_of_bounds[self._is_split].any() or not node_counts.all():
            raise ValueError("a tree is empty, or a split points outside its tree")
        children += np.repeat(self._roots, node_counts)[:, None]
        children[~self._is_split] = np.flatnonzero(~self._is_split)[:, None]
        self._children = children.ravel()

    def outputs(self, inputs: Inputs, models: np.ndarray) -> np.ndarray:
        """Return each row's sum of leaf values, using the model at its index in ``models``.

        A negative index means the row has no model, and yields NaN.
        """
        flat_values = self._cells(inputs)
        offsets = self._columns * len(models)
        tree_counts = np.append(self._tree_counts, 0)[models]
        totals = np.where(models < 0, np.nan, 0.0)
        for tree_idx in range(tree_counts.max(initial=0)):
            rows = np.flatnonzero(tree_counts > tree_idx)
            nodes = self._roots[self._first_trees[models[rows]] + tree_idx]
            while _take_unchecked(self._is_split, nodes).any():
                values = _take_unchecked(
                    flat_values, _take_unchecked(offsets, nodes) + rows
                )
                goes_right = values > _take_unchecked(self._highs, nodes)
                goes_right |= values < _take_unchecked(self._lows, nodes)
                nodes = _take_unchecked(self._children, nodes + nodes + goes_right)
            totals[rows] += _take_unchecked(self._leaf_values, nodes)
        return totals

    def shared_outputs(self, inputs: Inputs) -> np.ndarray:
        """Compute :meth:`outputs` for a forest with a single model that applies to all rows.

        Uses bitmask scoring, and falls back to traversal if the trees are too large or too many.
        """
        row_count = len(inputs[STATE_COL])
        if self._sieves is None:
            return self.outputs(inputs, np.zeros(row_count, np.intp))
        values = self._values(inputs)
        totals = np.zeros(row_count)
        for scorer in self._sieves:
            scorer.add_outputs(values, totals)
        return totals

    @cached_property
    def _sieves(self) -> list[BitmaskTreeScorer] | None:
        if len(self._roots) > _MAX_SCORERS * _TREES_PER_SCORER:
            return None
        if None in (
            trees := [self._left_to_right(root) for root in self._roots.tolist()]
        ):
            return None
        starts = range(0, len(trees), _TREES_PER_SCORER)
        return [
            BitmaskTreeScorer(trees[start : start + _TREES_PER_SCORER])
            for start in starts
        ]

    def _left_to_right(self, root: int) -> tuple[list[Split], list[float]] | None:
        """Return a tree's splits and leaf values in order, or None if it exceeds ``MAX_LEAVES``."""
        splits, leaves = [], []

        def visit(node: int, depth: int) -> bool:
            if not self._is_split[node]:
                leaves.append(self._leaf_values[node])
                return len(leaves) <= MAX_LEAVES
            first_leaf = len(leaves)
            if depth == MAX_LEAVES or not visit(self._children[2 * node], depth + 1):
                return False
            missing_right, feature_idx = divmod(
                int(self._columns[node]), len(self._input_names)
            )
            bounds = (self._lows[node], self._highs[node])
            left_leaves = range(first_leaf, len(leaves))
            splits.append(Split(feature_idx, *bounds, not missing_right, left_leaves))
            return visit(self._children[2 * node + 1], depth + 1)

        return (splits, leaves) if visit(root, 0) else None

    def _cells(self, inputs: Inputs) -> np.ndarray:
        """Flatten the inputs twice: with missing as NaN (goes left), then as inf (goes right)."""
        values = self._values(inputs).ravel()
        return np.concatenate([values, np.where(np.isnan(values), np.inf, values)])

    def _values(self, inputs: Inputs) -> np.ndarray:
        """Return a float matrix with one row per feature and NaN for missing values."""
        # A state that appears in no split is not missing: encode it as -1, matching no category.
        state_idx = pc.index_in(inputs[STATE_COL], self._categories).fill_null(-1)
        encoded = {
            **inputs,
            STATE_COL: pc.if_else(inputs[STATE_COL].is_valid(), state_idx, None),
        }
        values = np.stack([to_float_array(encoded[name]) for name in self._input_names])
        return np.where(np.isfinite(values), values, np.nan)
