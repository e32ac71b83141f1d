"""Tests that lookup-based scoring of a shared model exactly matches tree traversal."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from loadloom.models.forest import Forest
from loadloom.schema import MODEL_INPUT_COLS, STATE_COL
from tests import awkward
from tests.helpers import NODES_TYPE


def make_edge_case_inputs(rng: random.Random, num_rows: int) -> dict[str, pa.Array]:
    values = [None, math.nan, math.inf, -math.inf, *map(float, range(130))]
    numeric_inputs = {
        name: pa.array(rng.choices(values, k=num_rows), pa.float64())
        for name in MODEL_INPUT_COLS
    }
    states = rng.choices([*awkward.STATES, "unnamed", None], k=num_rows)
    return numeric_inputs | {STATE_COL: pa.array(states, pa.string())}


def make_right_skewed_tree(num_leaves: int) -> list[dict]:
    """Build a tree in which the left child of every split is a leaf."""
    nodes = []
    for depth in range(num_leaves - 1):
        split = {
            "feature": "load_lag_1h",
            "threshold": float(depth),
            "missing_left": False,
        }
        children = {"left_node": 2 * depth + 1, "right_node": 2 * depth + 2}
        nodes += [split | children, {"leaf_value": depth / 7}]
    return [*nodes, {"leaf_value": -1.0}]


@pytest.mark.parametrize("count", [0, 1, 2500])
def test_small_trees_are_scored_without_traversal(count, monkeypatch):
    rng = random.Random(2)
    trees = [
        make_right_skewed_tree(64),
        *(awkward.generate_random_tree(rng, i % 7) for i in range(150)),
    ]
    forest = Forest(pa.array([trees], pa.list_(NODES_TYPE)))
    inputs = make_edge_case_inputs(rng, count)
    expected = forest.outputs(inputs, np.zeros(count, np.intp))
    monkeypatch.setattr(Forest, "outputs", None)
    assert np.array_equal(forest.shared_outputs(inputs), expected)


@pytest.mark.parametrize(
    "trees", [[], [make_right_skewed_tree(65)], [make_right_skewed_tree(2)] * 1025]
)
def test_shared_outputs_match_traversal_for_any_model_size(trees):
    forest = Forest(pa.array([trees], pa.list_(NODES_TYPE)))
    inputs = make_edge_case_inputs(random.Random(3), 500)
    expected = forest.outputs(inputs, np.zeros(500, np.intp))
    assert np.array_equal(forest.shared_outputs(inputs), expected)
