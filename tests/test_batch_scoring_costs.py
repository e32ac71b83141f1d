"""Tests for batch scoring cost when the model registry is too large to broadcast."""

from loadloom.models.scoring import Models
from loadloom.models.state_trees import TreeResidualModels
from loadloom.plans import predictions
from loadloom.sources.folders import Folder, Run
from loadloom.sources.tables import stream_table
from tests.helpers import to_records


def test_large_registry_reuses_feature_shuffle(
    spark, strained, awkward_dir, tmp_path, monkeypatch
):
    def run_scoring(session, name: str) -> tuple[list, str]:
        run = Run(Folder(session, str(tmp_path / name)))
        messages = stream_table(session, awkward_dir, "load_messages")
        scored_df = predictions.score_clean_table(
            run, Models.load(session, awkward_dir), messages
        )
        assert scored_df.filter("residual_pred IS NOT NULL").count()
        return (
            to_records(scored_df, "msg_offset"),
            (run.output / "reports/predictions_v1.txt").read_text(),
        )

    monkeypatch.setattr(TreeResidualModels, "_predict_shuffled", None)
    assert run_scoring(strained, "large") == run_scoring(spark, "small")
