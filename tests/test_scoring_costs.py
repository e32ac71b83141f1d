"""Tests that scoring a full archive shuffles once and does not materialize the feature set."""

from loadloom.models.state_trees import TreeResidualModels
from loadloom.operators import training_table
from loadloom.plans import model_reviews
from loadloom.schema import FEATURE_COLS, LAG_COLS
from tests.helpers import assert_results_equal, run_sql


def test_large_registry_reuses_feature_shuffle(either, awkward_dir, monkeypatch):
    stored_cols = []
    original_stored = training_table.stored

    def spy_stored(df, label):
        stored_cols.extend(df.columns)
        return original_stored(df, label)

    monkeypatch.setattr(training_table, "stored", spy_stored)
    monkeypatch.setattr(TreeResidualModels, "_all_models", None)
    monkeypatch.setattr(TreeResidualModels, "_predict_shuffled", None)
    errors_df = model_reviews.error_by_split(either, awkward_dir)
    assert_results_equal(errors_df, run_sql("error_by_split", awkward_dir))
    assert set(stored_cols) & set(FEATURE_COLS) == {LAG_COLS[24]}
