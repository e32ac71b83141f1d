"""Tests for inference with stored trees and the holdout accuracy of newly trained models."""

import math
import random
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from loadloom.models.forecast import forecast
from loadloom.models.forest import Forest
from loadloom.models.global_model import GlobalModel
from loadloom.models.scoring import Models, score_with
from loadloom.models.state_lines import LinearResidualModels
from loadloom.models.state_trees import TreeResidualModels
from loadloom.operators.training_table import in_split
from loadloom.plans import features, predictions
from loadloom.schema import (
    FEATURE_COLS,
    LOAD_COL,
    MODEL_INPUT_COLS,
    STATE_COL,
    WEATHER_COLS,
)
from loadloom.sources.tables import read_table
from tests import awkward, brute_force
from tests.helpers import NODES_TYPE, assert_results_equal, run_sql, column, to_records


def median_ape(pdf, prediction_col):
    nonzero = pdf[pdf[LOAD_COL] != 0]
    return (
        ((nonzero[prediction_col] - nonzero[LOAD_COL]) / nonzero[LOAD_COL])
        .abs()
        .median()
    )


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return features.training_feature_table(spark, awkward_dir)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("models"))


def test_forest_matches_brute_force_traversal():
    rng = random.Random(1)
    models = [
        [awkward.generate_random_tree(rng, depth) for depth in range(count)]
        for count in (8, 0, 3)
    ]
    edge_values = [None, math.nan, math.inf, -math.inf]
    rows = [
        {
            name: rng.choice([*edge_values, *range(8), rng.uniform(0, 600)])
            for name in MODEL_INPUT_COLS
        }
        | {STATE_COL: rng.choice([*awkward.STATES, "unnamed", None])}
        for _ in range(2000)
    ]
    model_indices = np.array([rng.randrange(-1, 3) for _ in rows])
    # Use a sliced array, as a task would receive: its lists start at a nonzero buffer offset.
    forest = Forest(pa.array([models[2], *models], pa.list_(NODES_TYPE))[1:])
    inputs = {name: pa.array([row[name] for row in rows]) for name in MODEL_INPUT_COLS}
    expected = [
        math.nan if index < 0 else brute_force.predict(models[index], row)
        for index, row in zip(model_indices, rows)
    ]
    assert forest.outputs(inputs, model_indices) == pytest.approx(expected, nan_ok=True)


def test_forest_rejects_out_of_range_child_index():
    root = {"feature": "hour_of_day", "threshold": 5.0, "left_node": 1, "right_node": 2}
    with pytest.raises(ValueError, match="points outside"):
        Forest(pa.array([[[root, {"leaf_value": 1.0}]]], pa.list_(NODES_TYPE)))


def test_bundle_requires_global_model_but_not_residual_models(
    spark, table, awkward_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="no global model"):
        Models.load(spark, str(tmp_path))
    GlobalModel.load(spark, awkward_dir).save(spark, str(tmp_path))
    global_only_df, full_df = (
        Models.load(spark, path).score(table) for path in (str(tmp_path), awkward_dir)
    )
    assert global_only_df.where(
        "residual_pred IS NOT NULL OR predicted_load_mw <> global_pred"
    ).isEmpty()
    assert_results_equal(
        global_only_df.select("seq_no", "global_pred"),
        full_df.select("seq_no", "global_pred"),
    )


@pytest.mark.parametrize("data", ["awkward_dir", "small_dir", "empty_dir"])
def test_day_ahead_forecast_matches_brute_force(request, strained, data):
    data_dir = request.getfixturevalue(data)
    global_trees = column(run_sql("FROM global_model", data_dir), "nodes", "tree_no")
    state_trees = {
        row[STATE_COL]: row["trees"]
        for row in to_records(run_sql("named_models", data_dir))
    }
    holidays = {
        tuple(row.values())[:2]
        for row in to_records(run_sql("FROM holidays", data_dir))
    }
    histories, expected = {}, {}
    for row in to_records(run_sql("warmup_rows", data_dir), "event_time", "seq_no"):
        if row[LOAD_COL] is not None:
            histories.setdefault(row[STATE_COL], []).append(row)
    for state, rows in histories.items():
        loads = [row[LOAD_COL] for row in rows]
        for step in range(1, 25 if len(rows) >= 24 else 0):
            time = rows[-1]["event_time"].replace(minute=0, second=0) + timedelta(
                hours=step
            )
            inputs = {name: rows[-1][name] for name in (STATE_COL, *WEATHER_COLS)} | {
                "hour_of_day": time.hour,
                "day_of_week": time.isoweekday(),
                "is_weekend": time.isoweekday() >= 6,
                "is_holiday_state": (time.month, time.day) in holidays,
                **brute_force.compute_features(loads, no_history=loads[-24]),
            }
            loads.append(
                brute_force.predict(
                    global_trees + (state_trees.get(state) or []), inputs
                )
            )
            expected[state, step, time] = loads[-1]

    rows = to_records(predictions.recursive_day_ahead_forecast(strained, data_dir))
    assert len(rows) == len(expected)
    actual = {tuple(row.values())[:3]: row["predicted_load_mw"] for row in rows}
    assert actual == pytest.approx(expected)


def test_iterative_forecast_matches_single_pass_forecast(spark, awkward_dir):
    readings_df = read_table(spark, awkward_dir, "prediction_log")
    model = GlobalModel.load(spark, awkward_dir)
    empty_residual_models = TreeResidualModels(
        read_table(spark, awkward_dir, "state_models").limit(0)
    )
    single_pass_df = forecast(
        readings_df, Models(model, empty_residual_models), [214], hours=5
    )
    assert single_pass_df.count() > 5 * len(awkward.STATES)
    assert_results_equal(
        forecast(readings_df, Models(model), [214], hours=5), single_pass_df
    )


def test_custom_predictor_receives_only_input_columns_and_must_score_every_row(table):
    input_cols = list(MODEL_INPUT_COLS)
    scored_df = score_with(
        table, lambda batch: [list(batch.columns) == input_cols] * len(batch)
    )
    assert set(column(scored_df, "predicted_load_mw")) == {1.0}
    with pytest.raises(PythonException, match="gave 1 values for"):
        score_with(table.coalesce(1), lambda batch: [1.0]).collect()


def make_constant_input_df(spark, num_states: int, hours: int, load: str):
    """Build a DataFrame whose model inputs are constant except for state and hour."""
    df = spark.range(0, num_states * hours, numPartitions=2).selectExpr(
        "id AS seq_no",
        f"string(id % {num_states}) AS {STATE_COL}",
        f"timestamp_seconds(id DIV {num_states} * 3600) AS event_time",
        f"int(id DIV {num_states} % 24) AS hour_of_day",
        *(f"100D AS {name}" for name in MODEL_INPUT_COLS[2:]),
    )
    return df.withColumn(LOAD_COL, F.expr(f"double({load})"))


def test_linear_models_learn_per_state_residuals(either, awkward_dir):
    df = features.training_feature_table(either, awkward_dir)
    df = df.where("avg_temp_c BETWEEN -30 AND 55")
    slope = F.when(F.col(STATE_COL) == awkward.HOT, 2.0).otherwise(-1.0)
    df = df.withColumns(dict.fromkeys((*FEATURE_COLS, "global_pred"), F.lit(1000.0)))
    df = df.withColumn(LOAD_COL, 1010 + slope * F.col("avg_temp_c"))
    states_df = either.createDataFrame([(awkward.HOT,), ("A",)], [STATE_COL])
    residual_models = LinearResidualModels.fit(df.where(in_split("train")), states_df)
    test_pdf = (
        residual_models.predict(df.where(in_split("test")))
        .toArrow()
        .to_pandas()
        .dropna()
    )
    assert set(test_pdf.state_code) == {awkward.HOT, "A"}
    assert list(test_pdf.residual_pred) == pytest.approx(
        list(test_pdf[LOAD_COL] - 1000), abs=0.2
    )


def test_linear_models_correct_80_percent_bias_despite_outliers(spark):
    base_load = F.expr("100 + 30 * sin(seq_no / 50)")
    df = make_constant_input_df(spark, 1, 900, "NULL").withColumns(
        dict.fromkeys(FEATURE_COLS, base_load)
    )
    outlier_factor = F.when(F.col("seq_no") % 100 == 0, 50).otherwise(1)
    df = df.withColumns(
        {"global_pred": 0.2 * base_load, LOAD_COL: outlier_factor * base_load}
    )
    scored_df = LinearResidualModels.fit(df, df.select(STATE_COL).distinct()).predict(
        df
    )
    ratios_df = scored_df.select(
        ((F.col("global_pred") + F.col("residual_pred")) / base_load).alias("share")
    )
    assert column(ratios_df, "share") == pytest.approx([1] * 900, abs=0.005)
