"""Tree-based per-state residual models, stored in a registry with one file per state."""

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadloom.models.forest import Forest
from loadloom.operators.readings import filter_valid_state
from loadloom.operators.skew import SALT_COL, HotKeys, fits_broadcast, find_hot_states
from loadloom.schema import MODEL_INPUT_COLS, STATE_COL

_MODEL_FILE_PATTERN = r"(?s)\Astate_(.+)_residual_model\.trees\z"


def find_model_files(registry_df: DataFrame) -> DataFrame:
    """Return the files matching the model file pattern, with ``state_code`` parsed from the name."""
    parsed_df = registry_df.withColumn(
        STATE_COL, F.regexp_extract("file_name", _MODEL_FILE_PATTERN, 1)
    )
    return parsed_df.filter(F.col(STATE_COL) != "")


def get_valid_models(registry_df: DataFrame) -> DataFrame:
    """Return the files from :func:`find_model_files` that were read successfully."""
    return find_model_files(registry_df).filter(F.col("trees").isNotNull())


def to_registry(models_df: DataFrame) -> DataFrame:
    """Convert rows of ``state_code`` and ``trees`` to the registry schema."""
    file_name = F.concat(F.lit("state_"), STATE_COL, F.lit("_residual_model.trees"))
    return models_df.select(file_name.alias("file_name"), "trees")


def build_registry_report(registry_df: DataFrame, warmup_df: DataFrame) -> DataFrame:
    """Report whether the forecast is corrected for each state with a model file or readings."""
    tree_count = F.array_size("trees").alias("tree_count")
    files_df = find_model_files(registry_df).select(STATE_COL, "file_name", tree_count)
    warmup_counts_df = (
        filter_valid_state(warmup_df)
        .groupBy(STATE_COL)
        .agg(F.count("*").alias("seed_rows"))
    )
    status = (
        F.when(F.col("file_name").isNull(), "global_only")
        .when(F.col("tree_count").isNull(), "unreadable")
        .when(F.col("seed_rows") == 0, "unused")
        .otherwise("corrected")
    )
    return (
        files_df.join(warmup_counts_df, STATE_COL, "full")
        .fillna(0, ["seed_rows"])
        .withColumn("status", status)
    )


class TreeResidualModels:
    """Scores each state's rows with that state's model, if it has a valid one.

    A small registry is broadcast to every task. A large one is co-partitioned with the rows, with
    one copy of each model per salt, because a join would copy the whole model onto every row.
    Unsaved models may be identified by ``state_code`` instead of ``file_name``.
    """

    def __init__(self, registry_df: DataFrame):
        models_df = (
            get_valid_models(registry_df)
            if "file_name" in registry_df.columns
            else registry_df
        )
        self.table = models_df.select(STATE_COL, "trees")

    @cached_property
    def _all_models(self) -> Callable[..., Column] | None:
        """A scoring UDF that embeds all models, or None if they are too large to broadcast."""
        return (
            _make_residual_udf(self.table.toArrow())
            if fits_broadcast(self.table)
            else None
        )

    def predict(self, df: DataFrame, states_df: DataFrame | None = None) -> DataFrame:
        """Add ``residual_pred``, which is null for a state without a model.

        If given, ``states_df`` is used for hot key detection, to avoid evaluating an expensive ``df``.
        """
        if self._all_models is None:
            return self._predict_shuffled(
                df, find_hot_states(df if states_df is None else states_df)
            )
        return df.withColumn("residual_pred", self._all_models(*MODEL_INPUT_COLS))

    def headings(self) -> DataFrame | None:
        """Return the model table if it is too large to broadcast, otherwise None.

        Intended for callers that already shuffle their rows by state.
        """
        return self.table if self._all_models is None else None

    def predict_headed(self, df: DataFrame) -> DataFrame:
        """Like :meth:`predict`, for partitions in which each state's model precedes its rows."""
        output_df = df.drop("trees").withColumn(
            "residual_pred", F.lit(None).cast("double")
        )
        return df.mapInArrow(_predict_sorted, output_df.schema)

    def _predict_shuffled(self, df: DataFrame, hot_keys: HotKeys) -> DataFrame:
        combined_df = hot_keys.salted(df).unionByName(
            hot_keys.replicated(self.table), allowMissingColumns=True
        )
        sorted_df = combined_df.repartition(STATE_COL, SALT_COL).sortWithinPartitions(
            STATE_COL, F.col("trees").isNull()
        )
        return self.predict_headed(sorted_df.drop(SALT_COL))


def _make_residual_udf(models: pa.Table) -> Callable[..., Column]:
    states = models[STATE_COL].combine_chunks()
    forest = Forest(models["trees"].combine_chunks())

    @F.arrow_udf("double")
    def state_trees(*inputs: pa.Array) -> pa.Array:
        return _predict_residuals(forest, states, dict(zip(MODEL_INPUT_COLS, inputs)))

    return state_trees


def _predict_residuals(
    forest: Forest, states: pa.Array, inputs: dict[str, pa.Array]
) -> pa.Array:
    model_indices = (
        pc.index_in(inputs[STATE_COL], states).fill_null(-1).to_numpy().astype(np.intp)
    )
    return pa.array(forest.outputs(inputs, model_indices), mask=model_indices < 0)


def _predict_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Score batches in which each state's model precedes its rows."""
    carryover = []
    for batch in batches:
        models = pa.concat_batches(
            [*carryover, batch.filter(batch["trees"].is_valid())]
        )
        data_rows = batch.filter(batch["trees"].is_null()).drop_columns("trees")
        inputs = {name: data_rows[name] for name in MODEL_INPUT_COLS}
        residuals = _predict_residuals(
            Forest(models["trees"]), models[STATE_COL], inputs
        )
        yield data_rows.append_column("residual_pred", residuals)
        carryover = [models[-1:]]
