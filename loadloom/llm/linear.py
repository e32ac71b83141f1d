"""Linear models over sparse binary features, fitted on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loadloom.llm.batches import to_list_array, flatten_lists, segment_indices


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary matrix in coordinate (COO) format, with nonzero entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    height: int
    width: int

    @classmethod
    def of_features(
        cls,
        features: Iterable[tuple[np.ndarray, np.ndarray]],
        vocabulary: np.ndarray,
        height: int,
        levels: int = 1,
    ) -> SparseBinaryMatrix:
        """Encode (row indices, feature values) array pairs as indicators over ``vocabulary``.

        Each feature gets ``levels`` columns, one per count threshold: at least 1, 2, and so on.
        """
        flat_indices, width = [], len(vocabulary) * levels
        for rows, values in features:
            vocab_indices = (
                pc.index_in(values, pa.array(vocabulary)).fill_null(-1).to_numpy()
            )
            in_vocab = np.flatnonzero(vocab_indices >= 0)
            flat_indices.append(
                rows[in_vocab] * width + vocab_indices[in_vocab] * levels
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        entries, level_offsets = segment_indices(np.minimum(counts, levels))
        return cls(
            *np.divmod(flat_indices[entries] + level_offsets, max(width, 1)),
            height,
            width,
        )

    @classmethod
    def of_lists(
        cls, lists: pa.Array | pa.ChunkedArray, width: int
    ) -> SparseBinaryMatrix:
        columns, sizes = flatten_lists(lists)
        return cls(
            segment_indices(sizes)[0], columns.astype(np.intp), len(sizes), width
        )

    def to_lists(self) -> pa.ListArray:
        return to_list_array(self.columns.astype(np.int32), self.rows, self.height)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, weights[self.columns], self.height)

    def column_sums(self, values: np.ndarray) -> np.ndarray:
        """Return the column sums weighted by per-row ``values``, i.e. ``X.T @ values``."""
        return np.bincount(self.columns, values[self.rows], self.width)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the first axis."""
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def minimise(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_weights: np.ndarray,
    steps: int,
    l1_penalty: np.ndarray | float = 0.0,
    learning_rate: float = 0.3,
    lowest: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Minimise a smooth loss with L1 regularisation using proximal Adam.

    Weights are clipped to the lower bound ``lowest``.
    """
    weights = initial_weights
    moment1 = np.zeros_like(initial_weights)
    moment2 = np.zeros_like(initial_weights)
    for step in range(1, steps + 1):
        grad = gradient(weights)
        moment1 = 0.8 * moment1 + 0.2 * grad
        moment2 = 0.9 * moment2 + 0.1 * grad**2
        scale = np.sqrt(moment2 / (1 - 0.9**step)) + l1_penalty + 1e-9
        step_size = learning_rate * (1 - (step - 1) / steps) / scale
        updated = weights - step_size * moment1 / (1 - 0.8**step)
        weights = np.maximum(
            np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1_penalty, 0),
            lowest,
        )
    return weights
