"""Recursive multi-step forecasting: each prediction becomes history for the next hour."""

from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.functions import times
from loadloom.models.forest import Forest, to_float_array
from loadloom.models.scoring import Models
from loadloom.models.state_trees import TreeResidualModels
from loadloom.operators.lags import (
    TIME_ORDER,
    compute_history_features,
    compute_array_features,
    with_daily_fallback,
)
from loadloom.operators.ordering import get_last_n_per_key
from loadloom.operators.readings import filter_valid_load
from loadloom.schema import (
    CALENDAR_COLS,
    LAG_COLS,
    LOAD_COL,
    LOOKBACK_ROWS,
    PREDICTION_COL,
    STATE_COL,
    TIME_COL,
    WEATHER_COLS,
)
from loadloom.sources.scratch import materialize

# A state needs a day of load history so that its weekly lag can fall back to the daily lag.
MIN_LOAD_HISTORY = 24


def forecast(
    readings_df: DataFrame, models: Models, holidays: Collection[int], hours: int = 24
) -> DataFrame:
    """Forecast ``hours`` past each state's last reading, holding that reading's weather constant.

    Each state is aggregated into one row holding its last week of loads. Steps are sequential but
    states are independent, so each step is computed for many states at once.
    """
    if hours < 1:
        raise ValueError("a forecast must cover at least one hour")

    def get_step_timestamp(step: Column) -> Column:
        return times.from_epoch_hour(F.col("hour") + step)

    def build_calendar_struct(step: Column) -> Column:
        fields = times.calendar_fields(get_step_timestamp(step), holidays)
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    history_df = get_last_n_per_key(
        filter_valid_load(readings_df),
        [STATE_COL],
        TIME_ORDER,
        LOOKBACK_ROWS,
        rank="age",
    )
    states_df = (
        history_df.groupBy(STATE_COL)
        .agg(
            F.sort_array(F.collect_list(F.struct("age", LOAD_COL)), asc=False)[
                LOAD_COL
            ].alias("loads"),
            times.epoch_hour(F.max(TIME_COL)).alias("hour"),
            *(F.min_by(name, "age").alias(name) for name in WEATHER_COLS),
        )
        .filter(F.size("loads") >= MIN_LOAD_HISTORY)
        .withColumn(
            "calendar",
            F.transform(F.sequence(F.lit(1), F.lit(hours)), build_calendar_struct),
        )
    )
    if (
        isinstance(models.corrections, TreeResidualModels)
        and not models.global_model.is_relative
    ):
        forecasts_df = _forecast_single_pass(states_df, models, hours)
    else:
        forecasts_df = _forecast_iteratively(states_df, models, hours)
    step = F.col("pos") + 1
    return forecasts_df.select(STATE_COL, "hour", F.posexplode("path")).select(
        STATE_COL,
        step.alias("step_no"),
        get_step_timestamp(step).alias(TIME_COL),
        F.col("col").alias(PREDICTION_COL),
    )


def _forecast_iteratively(
    states_df: DataFrame, models: Models, hours: int
) -> DataFrame:
    """Forecast with one scoring job per step. Supports all model types."""
    for step in range(hours):
        states_df = materialize(states_df)
        calendar = {name: F.col("calendar")[step][name] for name in CALENDAR_COLS}
        features_df = with_daily_fallback(
            states_df.withColumns(calendar | compute_array_features("loads"))
        )
        extended_loads = F.array_append("loads", F.col(PREDICTION_COL))
        states_df = (
            models.score(features_df)
            .withColumn("loads", extended_loads)
            .select(*states_df.columns)
        )
    return states_df.withColumn("path", F.slice("loads", -hours, hours))


def _forecast_single_pass(
    states_df: DataFrame, models: Models, hours: int
) -> DataFrame:
    """Join each state to its trees and run all steps in-task. For non-relative tree models only."""
    joined_df = states_df.join(
        models.corrections.table.hint("merge"), STATE_COL, "left"
    )
    return joined_df.mapInArrow(
        partial(_forecast_batches, trees=models.global_model.trees, hours=hours),
        f"{STATE_COL} string, hour bigint, path array<double>",
    )


def _forecast_batches(
    batches: Iterator[pa.RecordBatch], trees: pa.ListArray, hours: int
) -> Iterator[pa.RecordBatch]:
    global_forest = Forest(pa.ListArray.from_arrays([0, len(trees)], trees))
    for batch in batches:
        residual_forest = Forest(batch["trees"])
        state_idx = np.arange(len(batch))
        loads = np.full((len(batch), LOOKBACK_ROWS + hours), np.nan)
        lengths = batch["loads"].value_lengths().to_numpy()
        is_observed = np.arange(LOOKBACK_ROWS) >= LOOKBACK_ROWS - lengths[:, None]
        loads[:, :LOOKBACK_ROWS][is_observed] = to_float_array(batch["loads"].flatten())
        calendar = batch["calendar"].flatten()
        for step in range(hours):
            features = compute_history_features(loads[:, step : step + LOOKBACK_ROWS])
            weekly_lag = features[LAG_COLS[168]]
            daily_lag = features[LAG_COLS[24]]
            features[LAG_COLS[168]] = np.where(
                np.isnan(weekly_lag), daily_lag, weekly_lag
            )
            features |= {
                name: to_float_array(calendar.field(name))[step::hours]
                for name in CALENDAR_COLS
            }
            features |= {name: batch[name] for name in (STATE_COL, *WEATHER_COLS)}
            global_pred = global_forest.outputs(features, np.zeros_like(state_idx))
            loads[:, LOOKBACK_ROWS + step] = global_pred + residual_forest.outputs(
                features, state_idx
            )
        predictions = pa.array(list(loads[:, LOOKBACK_ROWS:]), pa.list_(pa.float64()))
        yield batch.select([STATE_COL, "hour"]).append_column("path", predictions)
