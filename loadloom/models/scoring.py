"""Score rows with the models in a model directory, or with a user-supplied predictor."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.models.global_model import GlobalModel
from loadloom.models.state_lines import WEIGHTS_TABLE, LinearResidualModels
from loadloom.models.state_trees import TreeResidualModels
from loadloom.schema import MODEL_INPUT_COLS, PREDICTION_COL, STATE_COL
from loadloom.sources.folders import Folder, Manifest
from loadloom.sources.tables import read_table, table_folder

Predictor = Callable[[pd.DataFrame], Sequence[float]]


@dataclass(frozen=True)
class Models:
    """A global model and optional per-state residual models."""

    global_model: GlobalModel
    corrections: TreeResidualModels | LinearResidualModels | None = None

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Models:
        """Load the models in a directory, raising an error if it has no global model.

        Linear residual models saved by training take precedence over a registry of tree models.
        """
        model_dir = resolve_model_dir(spark, model_dir)
        model = GlobalModel.load(spark, model_dir)
        if table_folder(spark, model_dir, WEIGHTS_TABLE).exists():
            return cls(model, LinearResidualModels.load(spark, model_dir))
        if table_folder(spark, model_dir, "state_models").exists():
            return cls(
                model, TreeResidualModels(read_table(spark, model_dir, "state_models"))
            )
        return cls(model)

    def score(self, df: DataFrame, states_df: DataFrame | None = None) -> DataFrame:
        """Add ``global_pred``, ``residual_pred`` and their sum ``predicted_load_mw``.

        If ``df`` is expensive to compute, ``states_df`` can supply its state codes more cheaply.
        """
        df = self.global_model.predict(df)
        if self.corrections is None:
            return with_prediction(
                df.withColumn("residual_pred", F.lit(None).cast("double"))
            )
        return with_prediction(self.corrections.predict(df, states_df))

    def headings(self) -> DataFrame | None:
        """Return the per-state model header rows that :meth:`score_headed` requires, if any."""
        has_tree_models = isinstance(self.corrections, TreeResidualModels)
        return self.corrections.headings() if has_tree_models else None

    def score_headed(self, df: DataFrame) -> DataFrame:
        """Like :meth:`score` but without a shuffle, for rows preceded by their state's header."""
        if self.headings() is None:
            return self.score(df)
        return with_prediction(
            self.global_model.predict(self.corrections.predict_headed(df))
        )

    def without_correction(self, states_df: DataFrame) -> DataFrame:
        """Filter a DataFrame of distinct states to those without a residual model."""
        if self.corrections is None:
            return states_df
        return states_df.join(
            self.corrections.table.select(STATE_COL), STATE_COL, "left_anti"
        )


def resolve_model_dir(spark: SparkSession, model_dir: str) -> str:
    """Return the active directory that ``model_dir`` points to, or ``model_dir`` if none is set."""
    pointer = Manifest(Folder(spark, model_dir) / "live").get()
    return model_dir if pointer is None else pointer["folder"]


def set_active_model_dir(folder: Folder, model_dir: str) -> None:
    """Point ``folder`` at ``model_dir``, so that subsequent loads use the models stored there."""
    Manifest(folder / "live").set({"folder": Folder(folder.spark, model_dir).absolute})


def with_prediction(df: DataFrame) -> DataFrame:
    """Add the final prediction: the global prediction plus the residual correction, if any."""
    correction = F.coalesce("residual_pred", F.lit(0.0))
    return df.withColumn(PREDICTION_COL, F.col("global_pred") + correction)


def score_with(df: DataFrame, predictor: Predictor) -> DataFrame:
    """Add ``predicted_load_mw`` using a function that returns one value per row of a batch.

    The function runs on the executors. It receives the sixteen model inputs in training order, and
    never the target load.
    """

    @F.pandas_udf("double")
    def predict(inputs: pd.DataFrame) -> pd.Series:
        values = np.asarray(predictor(inputs), dtype=float).ravel()
        if len(values) != len(inputs):
            raise ValueError(
                f"the predictor gave {len(values)} values for {len(inputs)} rows"
            )
        return pd.Series(values)

    return df.withColumn(PREDICTION_COL, predict(F.struct(*MODEL_INPUT_COLS)))
