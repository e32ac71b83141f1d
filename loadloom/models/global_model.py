"""The global load model: an additive ensemble of regression trees, stored as one row per tree.

Trees cannot extrapolate beyond their training loads, and states differ in size a thousandfold.
Models trained here are therefore *relative*: their load features and target are expressed as
percent above the latest known load. Externally trained trees work in megawatts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.models.forest import Forest
from loadloom.models.state_profiles import PROFILE_FEATURES, StateProfiles
from loadloom.schema import FEATURE_COLS, LAG_COLS, MODEL_INPUT_COLS
from loadloom.sources.tables import SCHEMAS, table_folder

# The model is copied to every task, so files larger than this are rejected.
MAX_MODEL_BYTES = 256 << 20

_SPIKE_THRESHOLD_RATIO = 0.25
_SCHEMA = f"{SCHEMAS['global_model']}, is_relative boolean"


def with_baseline_load(df: DataFrame) -> DataFrame:
    """Add the baseline column ``anchor``, which holds the latest reliable load.

    The baseline is the first non-null, non-zero load feature, or 0 if there is none. If it is a
    spike, i.e. far from the median of the last three loads, that median is used instead.
    """
    lag_1, lag_2, lag_3 = (LAG_COLS[lag] for lag in (1, 2, 3))
    nonzero_loads = ", ".join(f"nullif({name}, 0D)" for name in FEATURE_COLS)
    median = (
        f"greatest(least({lag_1}, {lag_2}), least(greatest({lag_1}, {lag_2}), {lag_3}))"
    )
    is_spike = f"_median <> 0 AND abs(_latest - _median) > {_SPIKE_THRESHOLD_RATIO}D * abs(_median)"
    candidates_df = df.selectExpr(
        "*", f"coalesce({nonzero_loads}, 0D) AS _latest", f"{median} AS _median"
    )
    return candidates_df.select(
        *df.columns, F.expr(f"if({is_spike}, _median, _latest) AS anchor")
    )


def percent_above_baseline(col_name: str) -> Column:
    """Express a load column as percent above the baseline, the scale used by relative models."""
    return F.expr(f"try_divide(100 * ({col_name} - anchor), abs(anchor))")


def relative_inputs() -> dict[str, Column]:
    """Return the input expressions for a relative model, with the load features rescaled."""
    return {
        name: percent_above_baseline(name) if name in FEATURE_COLS else F.col(name)
        for name in MODEL_INPUT_COLS
    }


@dataclass(frozen=True)
class GlobalModel:
    """The trees as node lists, whether they are relative, and optional state profile features."""

    trees: pa.ListArray
    is_relative: bool
    profiles: StateProfiles | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> GlobalModel:
        folder = table_folder(spark, model_dir, "global_model")
        if not folder.exists():
            raise FileNotFoundError(f"there is no global model at {folder.path}")
        if folder.size() > MAX_MODEL_BYTES:
            raise ValueError(
                f"the global model at {folder.path} is too large to hand to each task"
            )
        table = (
            spark.read.schema(_SCHEMA).parquet(folder.path).toArrow().sort_by("tree_no")
        )
        trees = table["nodes"].combine_chunks()
        is_relative = any(table["is_relative"].to_pylist())
        return cls(trees, is_relative, StateProfiles.load(spark, model_dir))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        tree_count = len(self.trees)
        table = pa.table(
            [np.arange(tree_count), self.trees, np.full(tree_count, self.is_relative)],
            ["tree_no", "nodes", "is_relative"],
        )
        path = table_folder(spark, model_dir, "global_model").path
        if self.profiles is not None:
            self.profiles.save(model_dir)
        spark.createDataFrame(table).write.parquet(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``global_pred`` to rows with the model inputs. Only the inputs are sent to Python."""
        input_cols = (
            MODEL_INPUT_COLS
            if self.profiles is None
            else (*MODEL_INPUT_COLS, *PROFILE_FEATURES)
        )
        forest = Forest(
            pa.ListArray.from_arrays([0, len(self.trees)], self.trees), input_cols
        )

        @F.arrow_udf("double")
        def score_trees(*inputs: pa.Array) -> pa.Array:
            return pa.array(forest.shared_outputs(dict(zip(input_cols, inputs))))

        if not self.is_relative:
            return df.withColumn("global_pred", score_trees(*input_cols))
        relative_exprs = relative_inputs()
        delta = (
            score_trees(*(relative_exprs.get(name, name) for name in input_cols))
            / 100
            * F.abs("anchor")
        )
        baseline_df = with_baseline_load(
            df if self.profiles is None else self.profiles.add_to(df)
        )
        predictions_df = baseline_df.withColumn("global_pred", F.col("anchor") + delta)
        return predictions_df.drop("anchor", *PROFILE_FEATURES)
