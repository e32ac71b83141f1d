"""Slow, plain versions of features and tree models, to check the jobs against."""

import math
from statistics import fmean

from loadloom.schema import LAG_COLS, ROLLING_MEAN_COLS


def compute_features(
    loads: list[float | None], no_history: float | None = None
) -> dict:
    """The eight features that follow a history of loads."""
    found = {
        name: loads[-back] if len(loads) >= back else no_history
        for back, name in LAG_COLS.items()
    }
    for span, name in ROLLING_MEAN_COLS.items():
        present = [load for load in loads[-span:] if load is not None]
        found[name] = fmean(present) if present else None if loads else no_history
    return found


def predict(trees: list[list[dict]], inputs: dict) -> float:
    total = 0.0
    for nodes in trees:
        node = nodes[0]
        while name := node.get("feature"):
            value = inputs[name]
            if value is None or (name != "state_code" and not math.isfinite(value)):
                goes_left = node["missing_left"]
            elif name == "state_code":
                goes_left = value == node["category"]
            else:
                goes_left = value <= node["threshold"]
            node = nodes[node["left_node" if goes_left else "right_node"]]
        total += node["leaf_value"]
    return total
