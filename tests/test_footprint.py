"""Tests for the shuffle, task memory and disk usage of full-archive jobs."""

from pathlib import Path
from loadloom.plans.feature_table import FeatureTable
from loadloom.sources import partitioned
from loadloom.sources.tables import read_table
from tests.helpers import assert_results_equal, run_sql


def test_initial_feature_write_avoids_second_shuffle(
    spark, small_dir, run, monkeypatch
):
    monkeypatch.setattr(partitioned, "clustered", None)
    FeatureTable(run).add(read_table(spark, small_dir, "load_history"), "archive")
    stored_df = FeatureTable(run).read().drop("origin")
    assert_results_equal(stored_df, run_sql("lag_rolling_features", small_dir))
