"""Per-state residual models fitted by least squares.

A least-squares fit needs only sufficient statistics (sums over the rows). These are pre-aggregated
within each partition, so all states are fitted in one pass without shuffling a state's rows to a
single task.

The target is the unclipped residual. Spikes are down-weighted instead, based on each load's
deviation from the previous load, so the sample weights don't depend on the global model's error.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.models.global_model import with_baseline_load
from loadloom.operators.messages import VALID_RANGES
from loadloom.operators.skew import LookupTable, lookup
from loadloom.schema import (
    FEATURE_COLS,
    HUMIDITY_COL,
    LOAD_COL,
    STATE_COL,
    TEMPERATURE_COL,
    TEMPERATURE_CHANGE_COL,
)
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import table_folder

WEIGHTS_TABLE = "state_weights"

_FIT_DDL = "intercept double, centers array<double>, weights array<double>"
# The ridge penalty, as a fraction of each regressor's variance.
_L2_PENALTY = 0.001
# Loads are expressed as deviations from the latest trusted load, scaled by the state's load level.
_LOAD_LEVEL_EXPR = "coalesce(abs(load_roll_mean_168h), abs(global_pred))"
_DEVIATION_BOUNDS = (-0.5, 0.5)
# Clip each input so that a single faulty reading can't distort the whole fit.
_CLIP_BOUNDS = {
    **{f"_off_{name}": _DEVIATION_BOUNDS for name in FEATURE_COLS},
    "is_weekend": (0.0, 1.0),
    "is_holiday_state": (0.0, 1.0),
    TEMPERATURE_COL: VALID_RANGES[TEMPERATURE_COL],
    TEMPERATURE_CHANGE_COL: (-30.0, 30.0),
    HUMIDITY_COL: VALID_RANGES[HUMIDITY_COL],
}


def _clip_sql(col_name: str, low: float, high: float) -> str:
    return f"if({col_name} < {low}D, {low}D, if({col_name} > {high}D, {high}D, {col_name}))"


_REGRESSOR_EXPRS = (
    "try_divide(nullif(anchor, 0D) - global_pred, _level)",
    *(_clip_sql(name, *bounds) for name, bounds in _CLIP_BOUNDS.items()),
    *(
        f"{trig_func}(pi() * {k} / 12 * hour_of_day)"
        for k in (1, 2, 3, 4)
        for trig_func in ("sin", "cos")
    ),
)
# Each row of the augmented design matrix holds the intercept term, the regressors and the target.
_MATRIX_WIDTH = len(_REGRESSOR_EXPRS) + 2
_TARGET_EXPR = f"try_divide({LOAD_COL} - global_pred, _level)"


def _with_deviations(df: DataFrame, load_cols: Sequence[str]) -> DataFrame:
    deviation_exprs = (
        f"try_divide({name} - anchor, _level) AS _off_{name}" for name in load_cols
    )
    return (
        with_baseline_load(df)
        .selectExpr("*", f"{_LOAD_LEVEL_EXPR} AS _level")
        .selectExpr("*", *deviation_exprs)
    )


@dataclass(frozen=True)
class LinearResidualModels:
    """Per-state ridge regressions of the global model's residual on the model inputs."""

    table: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, states_df: DataFrame, spike_threshold: float = 0.25
    ) -> LinearResidualModels:
        """Fit a model for each state in ``states_df`` on all of its rows in ``df``.

        ``df`` must contain the model inputs and ``global_pred``. A row whose load jumps by k times
        ``spike_threshold`` (a fraction of the state's load level) gets weight 1 / k^2 for k > 1.
        """
        sqrt_weight_expr = (
            f"{spike_threshold}D / greatest(abs(_off_{LOAD_COL}), {spike_threshold}D)"
        )
        weighted_exprs = (
            f"_root * {expr} AS cell{i}"
            for i, expr in enumerate(("1D", *_REGRESSOR_EXPRS, _TARGET_EXPR))
        )
        train_df = lookup(df, states_df.select(STATE_COL), [STATE_COL], "left_semi")
        sums_sql = ", ".join(
            f"sum(sums[{i}])" for i in range(_MATRIX_WIDTH * (_MATRIX_WIDTH + 1) // 2)
        )
        fits_df = (
            _with_deviations(train_df, (*FEATURE_COLS, LOAD_COL))
            .withColumn("_root", F.expr(sqrt_weight_expr))
            .selectExpr(STATE_COL, *weighted_exprs)
            .mapInArrow(
                _compute_gram_matrices, f"{STATE_COL} string, sums array<double>"
            )
            .groupBy(STATE_COL)
            .agg(F.expr(f"array({sums_sql})").alias("sums"))
            .select(
                STATE_COL, F.pandas_udf(_solve_ridge, _FIT_DDL)("sums").alias("fit")
            )
        )
        return cls(materialize(fits_df.select(STATE_COL, "fit.*")))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> LinearResidualModels:
        path = table_folder(spark, model_dir, WEIGHTS_TABLE).path
        return cls(spark.read.schema(f"{STATE_COL} string, {_FIT_DDL}").parquet(path))

    def save(self, model_dir: str) -> None:
        path = table_folder(self.table.sparkSession, model_dir, WEIGHTS_TABLE).path
        self.table.write.parquet(path)

    def only(self, states_df: DataFrame) -> LinearResidualModels:
        """Return only the models for the given states."""
        return LinearResidualModels(self.table.join(states_df, STATE_COL, "left_semi"))

    @cached_property
    def _by_state(self) -> LookupTable:
        return LookupTable(self.table, [STATE_COL])

    def predict(self, df: DataFrame, states_df: DataFrame | None = None) -> DataFrame:
        """Add ``residual_pred``, null for states without a model. Missing inputs are mean-imputed."""
        regressors = F.expr(f"array({', '.join(_REGRESSOR_EXPRS)})")

        def compute_contribution(regressor: Column, index: Column) -> Column:
            centered = regressor - F.col("centers")[index]
            return F.coalesce(F.col("weights")[index] * centered, F.lit(0.0))

        scaled_residual = F.aggregate(
            F.transform(regressors, compute_contribution),
            "intercept",
            lambda acc, x: acc + x,
        )
        joined_df = self._by_state.joined_to(
            _with_deviations(df, FEATURE_COLS), row_keys=states_df
        )
        return joined_df.select(
            *df.columns, (scaled_residual * F.col("_level")).alias("residual_pred")
        )


def _compute_gram_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the flattened upper triangle of the Gram matrix for each state in each batch."""
    upper_indices = np.triu_indices(_MATRIX_WIDTH)
    for batch in batches:
        matrix = np.column_stack(
            [column.fill_null(0.0) for column in batch.columns[1:]]
        )
        encoded_states = batch[STATE_COL].dictionary_encode()
        state_indices = encoded_states.indices.to_numpy()
        groups = np.split(
            matrix[np.argsort(state_indices)],
            np.cumsum(np.bincount(state_indices))[:-1],
        )
        sums = [np.einsum("ra,rb->ab", group, group)[upper_indices] for group in groups]
        yield pa.record_batch({STATE_COL: encoded_states.dictionary, "sums": sums})


def _solve_ridge(sums: pd.Series) -> pd.DataFrame:
    """Solve the ridge regressions for a batch of states from their flattened Gram matrices."""
    gram = np.empty((len(sums), _MATRIX_WIDTH, _MATRIX_WIDTH))
    row_idx, col_idx = np.triu_indices(_MATRIX_WIDTH)
    gram[:, row_idx, col_idx] = gram[:, col_idx, row_idx] = np.stack(sums)
    gram /= gram[:, :1, :1].copy()
    means = gram[:, 0, 1:]
    covariances = gram[:, 1:, 1:] - means[:, :, None] * means[:, None, :]
    # The epsilon gives a zero-variance regressor a coefficient of 0.
    penalties = np.eye(len(_REGRESSOR_EXPRS)) * (
        covariances[:, :-1, :-1] * _L2_PENALTY + 1e-8
    )
    coefficients = np.linalg.solve(
        covariances[:, :-1, :-1] + penalties, covariances[:, :-1, -1:]
    )
    fits = zip(means[:, -1], means[:, :-1], coefficients[..., 0])
    return pd.DataFrame(fits, columns=["intercept", "centers", "weights"])


def fit_temperature_regressions(df: DataFrame) -> DataFrame:
    """Fit an ordinary least-squares regression of the global residual on temperature per state."""
    residual = F.col(LOAD_COL) - F.col("global_pred")
    temperature = F.col(TEMPERATURE_COL)
    raw_slope = F.try_divide(F.covar_pop(residual, temperature), F.var_pop(temperature))
    slope = F.coalesce(
        F.when(F.min(temperature) < F.max(temperature), raw_slope), F.lit(0.0)
    )
    intercept = F.avg(residual) - slope * F.avg(temperature)
    return df.groupBy(STATE_COL).agg(slope.alias("slope"), intercept.alias("intercept"))
