"""Target encoding of states as three global model features, regardless of the number of states.

A *step* is the percentage change from the latest load. A state's profile measures how its steps in
the training data differ from those of all states: in overall mean, in mean per hour of the day,
and in magnitude. With few rows the differences shrink towards 0, the default for unseen states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.operators.skew import LookupTable
from loadloom.schema import STATE_COL
from loadloom.sources.scratch import materialize
from loadloom.sources.tables import table_folder

PROFILE_FEATURES = ("state_step", "state_hour_step", "state_swing")

_TABLE_NAME = "state_profiles"
_SCHEMA = f"{STATE_COL} string, state_step double, hour_steps map<int, double>, state_swing double"
# Smooth each mean with this many pseudo-observations at the global mean.
_PRIOR_ROWS = 10
_ROUND_DIGITS = 6
_HOUR_EXPR = "if(hour_of_day BETWEEN 0 AND 23, hour_of_day, -1)"


class StateProfiles:
    """A lookup table with one profile per state, joined rather than collected to the driver."""

    def __init__(self, table: DataFrame):
        # Rounding removes floating-point noise from summation order, so refits are reproducible.
        # It is slow, so apply it to the profiles before the join rather than to every joined row.
        rounded_cols = {
            "state_step": F.round("state_step", _ROUND_DIGITS),
            "hour_steps": F.transform_values(
                "hour_steps", lambda _, step: F.round(step, _ROUND_DIGITS)
            ),
            "state_swing": F.round("state_swing", _ROUND_DIGITS),
        }
        self._table = table
        self._profiles = LookupTable(table.withColumns(rounded_cols), [STATE_COL])

    @classmethod
    def fit(cls, df: DataFrame, step: Column, weight: Column) -> StateProfiles:
        """Fit the profiles from weighted means of ``step`` over all rows."""
        hourly_sums_df = materialize(
            df.groupBy(STATE_COL, F.expr(_HOUR_EXPR).alias("hour")).agg(
                F.sum(weight).alias("weight"),
                F.sum(weight * step).alias("steps"),
                F.sum(weight * F.abs(step)).alias("sizes"),
            )
        )
        global_means_df = hourly_sums_df.groupBy("hour").agg(
            *(
                (F.sum(name) / F.sum("weight")).alias(f"usual_{name}")
                for name in ("steps", "sizes")
            )
        )
        step_deviation, magnitude_deviation = (
            F.expr(f"{name} - weight * usual_{name}") for name in ("steps", "sizes")
        )
        hour_entry = F.struct("hour", step_deviation / (F.col("weight") + _PRIOR_ROWS))
        smoothed_weight = F.sum("weight") + _PRIOR_ROWS
        profiles_df = (
            hourly_sums_df.join(F.broadcast(global_means_df), "hour")
            .groupBy(STATE_COL)
            .agg(
                (F.sum(step_deviation) / smoothed_weight).alias("state_step"),
                F.map_from_entries(F.collect_list(hour_entry)).alias("hour_steps"),
                (F.sum(magnitude_deviation) / smoothed_weight).alias("state_swing"),
            )
        )
        return cls(materialize(profiles_df))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> StateProfiles | None:
        folder = table_folder(spark, model_dir, _TABLE_NAME)
        return (
            cls(spark.read.schema(_SCHEMA).parquet(folder.path))
            if folder.exists()
            else None
        )

    def save(self, model_dir: str) -> None:
        self._table.write.parquet(
            table_folder(self._table.sparkSession, model_dir, _TABLE_NAME).path
        )

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the ``PROFILE_FEATURES`` columns, filling nulls with 0."""
        value_exprs = ("state_step", f"hour_steps[{_HOUR_EXPR}]", "state_swing")
        feature_exprs = (
            f"nvl({expr}, 0D) AS {name}"
            for name, expr in zip(PROFILE_FEATURES, value_exprs)
        )
        return self._profiles.joined_to(df).select(
            *df.columns, *map(F.expr, feature_exprs)
        )
