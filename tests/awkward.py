"""Generators for small edge-case tables. All values, including the corrupted ones, are synthetic."""

import math
import random

from loadloom.schema import (
    BASE_COLS,
    CALENDAR_COLS,
    MEASURE_COLS,
    MODEL_INPUT_COLS,
    WIRE_KEY_BY_COL,
    WIRE_TYPES,
)
from tests.helpers import make_message, make_reading, format_timestamp

HOT = "HOT"
# The last two codes are in code point order; UTF-16 order would reverse them.
STATES = ("A", "a", "A ", "B_2", 'q"x,\\', "two\nlines", "～", "\U0001f50c")
BAD_TIMES = (
    None,
    "",
    "unknown",
    "2020-02-30 10:00:00",
    "2020-02-11 24:00:00",
    "2020-02-11 10:00:60",
    "2020-02-11T10:00:00",
    "2020-2-11 10:00:00",
    " 2020-02-11 10:00:00",
    "2020-02-11 10:00:00\n",
    "2020-02-11 10:00:00.0",
)
EDGE_CASE_CELLS = "| 7 |+7|7.0|1e1|1e999|NaN|inf|1d|0x10|1,5|٧|3000000000".split("|")
EDGE_CASE_VALUES = (*EDGE_CASE_CELLS, 7.0, True, [1], {"a": 1}, 2**31)
BAD_PAYLOADS = (
    None,
    "",
    " ",
    "null",
    "42",
    "[]",
    "{}",
    '[{"State_Code": "A"}]',
    '"text"',
    "ping",
)


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    scored = [
        _add_predictions(rng, row)
        for row in _generate_readings(rng, range(0, 110), (*STATES, ""))
    ]
    exported = [
        _add_predictions(rng, row)
        for row in _generate_readings(rng, range(60, 130), (*STATES, ""))
    ]
    return {
        "load_history": _generate_readings(rng, range(0, 760), STATES),
        # The warm-up data overlaps the load history, so adding it updates stored features.
        "warmup_history": _generate_readings(rng, range(700, 880), (*STATES[1:], "")),
        "load_messages": _generate_messages(
            rng, _generate_readings(rng, range(870, 960), (*STATES, ""))
        ),
        "demand_messages": _generate_messages(
            rng, [_generate_spot_reading(rng, n) for n in range(300)]
        ),
        "csv_files": _generate_csv_files(rng),
        "prediction_log": scored,
        "prediction_export": exported + exported[:1] * 150,
        "state_names": [
            {"state_code": s, "state_name": f'Land "{s}", é'} for s in STATES[::2]
        ],
        "state_regions": [
            {
                "entry_no": 50 - n,
                "region_name": rng.choice(["North", "South"]),
                "state_code": s,
            }
            for n, s in enumerate((*STATES[:5], *STATES[:3], HOT, ""))
        ],
        "holidays": [
            {"holiday_month": month, "holiday_day": day}
            for month, day in (
                (2, 29),
                (2, 29),
                (2, 30),
                (3, 18),
                (1, 112),
                (2**31 - 1, 1),
            )
        ],
        "global_model": [
            {"tree_no": 9 - 2 * n, "nodes": generate_random_tree(rng, n)}
            for n in range(7)
        ],
        "state_models": _generate_model_registry(rng),
    }


def _generate_readings(
    rng: random.Random, hours: range, states: tuple[str, ...]
) -> list[dict]:
    """Generate skewed readings: a third belong to the hot state, many with the same timestamp."""
    keys = [(state, hour) for hour in hours for state in (*states, HOT, HOT, HOT)]
    keys = [key for key in keys if rng.random() > 0.03 and key[1] % 97 != 50]
    keys += [(HOT, hours[len(hours) * 3 // 4])] * len(hours)
    keys += [
        (state, hour + rng.choice([0, 0, 0.5])) for state, hour in rng.sample(keys, 60)
    ]
    keys += [("off-beat", hours[0] + hour) for hour in (0.5, 1, 2, 3.5, 7)]
    keys += [
        ("once", hours[3]),
        ("a", hours[0] - 5000),
        (None, hours[5]),
        (None, hours[-1] + 2),
    ]
    keys += [("late", hour) for hour in hours[-200:]]
    rows = []
    for index, (state, hour) in enumerate(keys):
        base_load = 100 * (1 + len(state or ""))
        load = base_load * (
            1 + 0.2 * math.sin(hour * math.pi / 12) + 0.1 * math.sin(hour / 9)
        )
        row = make_reading(
            7 * index - 500, state, hour, round(load + rng.gauss(0, 2), 2)
        )
        if state == "a":
            row["gross_load_mw"] = 0.1
        elif state != "A ":
            row["avg_temp_c"] = round(rng.uniform(-35, 60), 1)
            row["avg_humidity_pct"] = round(rng.uniform(-5, 110), 1)
        rows.append(_corrupt_row(rng, row))
    return rows


def _corrupt_row(rng: random.Random, row: dict) -> dict:
    if rng.random() < 0.04:
        row[rng.choice(MEASURE_COLS)] = rng.choice(
            [None, math.nan, math.inf, -math.inf]
        )
    if rng.random() < 0.01:
        row["gross_load_mw"] = rng.choice([0.0, -0.0, -12.5, 2e6])
    if rng.random() < 0.02:
        row[rng.choice(CALENDAR_COLS)] = rng.choice([None, -1, 0, 8, 24])
    if rng.random() < 0.015:
        row["timestamp_utc"] = rng.choice(BAD_TIMES)
    return row


def _add_predictions(rng: random.Random, row: dict) -> dict:
    noisy_load = round((row["gross_load_mw"] or 5) * rng.uniform(0.8, 1.2), 2)
    edge_case = rng.choice([None, math.nan, math.inf, row["gross_load_mw"], 9000.0])
    prediction = (
        None
        if row["state_code"] == "B_2"
        else edge_case if rng.random() < 0.08 else noisy_load
    )
    return {
        **row,
        "predicted_load_mw": prediction,
        "global_predicted_load_mw": prediction,
    }


def _generate_spot_reading(rng: random.Random, index: int) -> dict:
    timestamp = (
        rng.choice(BAD_TIMES) if index % 9 == 0 else format_timestamp(index / 3600)
    )
    state = rng.choice(STATES)
    demand = rng.choice([math.nan, 17, rng.random(), 1e22])
    return {
        "state": state,
        "timestamp": timestamp,
        "demand_mw": demand,
        "renewable_share": 2,
    }


def _generate_messages(rng: random.Random, rows: list[dict]) -> list[dict]:
    messages = []
    for index, row in enumerate(rows):
        row = {k: None if v in (math.inf, -math.inf) else v for k, v in row.items()}
        row.pop("seq_no", None)
        if rng.random() < 0.1:
            row[rng.choice(list(row)[2:])] = rng.choice(EDGE_CASE_VALUES)
        if rng.random() < 0.05:
            del row[rng.choice(list(row))]
        if rng.random() < 0.02:
            row |= {
                "GROSS_LOAD_MW": 1,
                "Meter": {"State_Code": "spare", "Hour_Of_Day": 99},
            }
        payload = make_message(0, row)["payload"]
        if rng.random() < 0.05:
            payload = rng.choice(
                [*BAD_PAYLOADS, payload[:-1], payload[:60], f"\n {payload}"]
            )
        messages.append(make_message(5 * index - 100, payload))
    return messages


def _generate_csv_files(rng: random.Random) -> list[dict]:
    def to_csv_line(cells: list) -> str:
        texts = ["" if cell is None else str(cell) for cell in cells]
        quoted = ['"{}"'.format(text.replace('"', '""')) for text in texts]
        return ",".join(
            q if '"' in t or "," in t or rng.random() < 0.1 else t
            for t, q in zip(texts, quoted)
        )

    keys = list(WIRE_TYPES)
    contents = [
        None,
        "",
        "\r\n\n",
        to_csv_line(keys),
        f"{to_csv_line(keys).lower()}\n1",
        f" {to_csv_line(keys[:-1])}\n",
    ]
    for index in range(16):
        col_names = rng.sample([*BASE_COLS, "Remark", "gross_load_mw"], 12)
        lines = [
            "",
            to_csv_line([WIRE_KEY_BY_COL.get(name, name) for name in col_names]),
        ]
        for hour in range(740 + index, 760 + index):
            row = make_reading(0, rng.choice([*STATES[:5], ""]), hour, Remark='a, "b"')
            row[rng.choice(BASE_COLS[2:])] = rng.choice(EDGE_CASE_CELLS)
            cells = [
                rng.random() if name == "gross_load_mw" else row[name]
                for name in col_names
            ]
            lines.append(
                to_csv_line(
                    rng.choice([cells] * 12 + [cells[1:], [*cells, ""], [], [" "]])
                )
            )
        contents.append(rng.choice(["\n", "\r\n"]).join(lines) + rng.choice(["", "\n"]))
    return [
        {
            "file_id": 90 - 4 * index,
            "file_name": f"day_{index % 5}.csv",
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def generate_random_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate a decision tree as a node list, with the root first and the other nodes shuffled."""
    free_indices = [0, *rng.sample(range(1, 2 ** (depth + 1)), 2 ** (depth + 1) - 1)]
    nodes = [{"leaf_value": rng.uniform(-20, 90)} for _ in free_indices]

    def build_subtree(remaining_depth: int) -> int:
        node_index = free_indices.pop(0)
        if remaining_depth and (node_index == 0 or rng.random() < 0.85):
            feature = rng.choice([*MODEL_INPUT_COLS, "state_code"])
            threshold = (
                rng.uniform(50, 500) if feature.startswith("load") else rng.randrange(8)
            )
            nodes[node_index] = {
                "feature": feature,
                "category": (
                    rng.choice([*STATES, HOT, ""]) if feature == "state_code" else None
                ),
                "threshold": None if feature == "state_code" else threshold,
                "missing_left": rng.random() < 0.5,
                "left_node": build_subtree(remaining_depth - 1),
                "right_node": build_subtree(remaining_depth - 1),
            }
        return node_index

    build_subtree(depth)
    return nodes


def _generate_model_registry(rng: random.Random) -> list[dict]:
    def generate_trees(count: int) -> list:
        return [generate_random_tree(rng, depth) for depth in range(count)]

    models = {
        "A": generate_trees(3),
        "B_2": generate_trees(2),
        HOT: generate_trees(5),
        "a": [],
        "A ": None,
        "": generate_trees(1),
    }
    models |= {"two\nlines": generate_trees(4), "ghost": generate_trees(1)}
    files = {
        f"state_{code}_residual_model.trees": model for code, model in models.items()
    }
    for name in (
        "state_late_residual_model.trees\n",
        "state_late_residual_modelxtrees",
        "notes",
    ):
        files[name] = generate_trees(1)
    return [{"file_name": name, "trees": model} for name, model in files.items()]
