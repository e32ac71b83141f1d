"""Evaluation of the deployed models on the archive, using the training features and splits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadloom.models import evaluation, state_trees
from loadloom.models.global_model import GlobalModel
from loadloom.models.scoring import Models
from loadloom.operators.training_table import in_split, build_training_table
from loadloom.plans.features import training_feature_table
from loadloom.schema import LAG_COLS, LOAD_COL, PREDICTION_COL, STATE_COL, TIME_COL
from loadloom.sources.scratch import materialize, create_scratch_folder
from loadloom.sources.tables import read_table, table_folder


def _score_splits(spark: SparkSession, data_dir: str, *splits: str) -> DataFrame:
    models = Models.load(spark, data_dir)
    return models.score(
        training_feature_table(spark, data_dir).filter(in_split(*splits))
    )


def model_registry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which states in the warm-up week have a residual model, and any unused model files."""
    return state_trees.build_registry_report(
        read_table(spark, data_dir, "state_models"),
        read_table(spark, data_dir, "warmup_history"),
    )


def stored_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the global model's residual per training row (the per-state models' target)."""
    scored_df = GlobalModel.load(spark, data_dir).predict(
        training_feature_table(spark, data_dir)
    )
    residual = (F.col(LOAD_COL) - F.col("global_pred")).alias("residual")
    return scored_df.select(
        "seq_no", "split_name", STATE_COL, TIME_COL, LOAD_COL, "global_pred", residual
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's test errors with and without its residual model."""
    return evaluation.by_state(_score_splits(spark, data_dir, "test"))


def error_by_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the global model, the corrected model and the seasonal baseline on each split.

    Every row needs a score, so scoring runs during feature generation and the features are never
    materialized.
    """
    prediction_cols = {
        "global": "global_pred",
        "corrected": PREDICTION_COL,
        "naive": LAG_COLS[24],
    }
    archive_df = read_table(spark, data_dir, "load_history")
    models = Models.load(spark, data_dir)
    scored_df = build_training_table(
        archive_df, (LOAD_COL, *prediction_cols.values()), models
    )
    return evaluation.by_split(scored_df, prediction_cols)


def top_bottom_improvement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom ten states by residual model improvement on the test split."""
    results_df = materialize(
        evaluation.gate_results(_score_splits(spark, data_dir, "test"))
    )
    return evaluation.best_and_worst(results_df).withColumnsRenamed(
        {"global_rmse": "rmse_global", "corrected_rmse": "rmse_corrected"}
    )


def rmse_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot test RMSE to one row per corrected state and model, for a before-and-after chart."""
    results_df = evaluation.gate_results(_score_splits(spark, data_dir, "test"))
    renames = {"global_rmse": "RMSE_Global", "corrected_rmse": "RMSE_Corrected"}
    return results_df.withColumnsRenamed(renames).unpivot(
        STATE_COL, [*renames.values()], "model_name", "rmse"
    )


def actual_vs_predicted_grid(
    spark: SparkSession, data_dir: str, cell_mw: int = 100
) -> DataFrame:
    """Compute a 2D histogram of the global model's test predictions against the actual load."""
    return evaluation.scatter_cells(_score_splits(spark, data_dir, "test"), cell_mw)


def first_test_week_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual load with global and corrected predictions for each state's first test week."""
    return evaluation.first_days(_score_splits(spark, data_dir, "test"))


def best_state_test_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first test week of the state most improved by its residual model."""
    return evaluation.first_days_of_best_state(_score_splits(spark, data_dir, "test"))


def residual_gate_review(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-evaluate residual models on validation data and write a registry of those that pass."""
    holdout_df = _score_splits(spark, data_dir, "validation", "test")
    results_df = materialize(evaluation.gate_on_validation(holdout_df))
    registry_df = read_table(spark, data_dir, "state_models")
    accepted_df = state_trees.get_valid_models(registry_df).join(
        results_df.filter("is_kept"), STATE_COL, "left_semi"
    )
    output_dir = output_dir or create_scratch_folder(spark, "registry").path
    path = table_folder(spark, output_dir, "state_models").path
    accepted_df.select(*registry_df.columns).write.parquet(path)
    return results_df
