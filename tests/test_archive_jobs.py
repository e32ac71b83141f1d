"""Tests for batch job outputs, validation, reports and idempotency."""

import json
import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from loadloom.operators import lags
from loadloom.plans import feature_table, predictions, stress_copies
from loadloom.plans.feature_table import FeatureTable
from loadloom.schema import FEATURE_COLS, WIRE_TYPES
from loadloom.sources.csv import read_table_csv
from loadloom.sources.folders import Folder, Manifest, Marker, Run
from loadloom.sources.partitioned import DatePartitionedTable
from loadloom.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_checkpoint_root,
)
from loadloom.sources.tables import normalize_prediction_log, read_table
from tests.helpers import (
    assert_results_equal,
    run_sql,
    column,
    list_data_files,
    make_df,
    make_reading,
    to_records,
    format_timestamp,
)


def make_six_hour_df(spark):
    rows = [
        make_reading(10 * hour + n, "AB"[n], hour) for hour in range(6) for n in (0, 1)
    ]
    return make_df(spark, [*rows[::-1], make_reading(99, "A", 0, timestamp_utc="soon")])


def test_csv_archive_is_read_by_header_and_numbered_in_file_order(either, tmp_path):
    header = list(WIRE_TYPES)[::-1]
    lines = [
        f"50,1,warm,0,0,1,7.0,{load},{format_timestamp(0)},A" for load in range(30)
    ]
    (tmp_path / "a.csv").write_text("\n".join([",".join(header), *lines]))
    rows = to_records(read_table_csv(either, str(tmp_path)), "seq_no")
    assert [(row["seq_no"], row["gross_load_mw"]) for row in rows] == list(
        enumerate(range(30), 1)
    )
    assert {(row["avg_temp_c"], row["hour_of_day"]) for row in rows} == {(None, None)}
    (tmp_path / "a.csv").write_text(",".join(header[1:]))
    with pytest.raises(ValueError, match="required columns avg_humidity_pct"):
        read_table_csv(either, str(tmp_path))


def test_merge_is_atomic_and_skips_replayed_batches(spark, folder, monkeypatch):
    schema = "n bigint, date string"

    def merge_batch(batch_id, *rows):
        def sum_by_date(existing_df, new_df):
            return (
                existing_df.unionByName(new_df)
                .groupBy("date")
                .agg(F.sum("n").alias("n"))
            )

        DatePartitionedTable(folder, schema).merge(
            spark.createDataFrame(list(rows), schema), sum_by_date, batch_id
        )

    def fail_commit(manifest, document):
        raise OSError("lost the cluster")

    merge_batch(0, (1, "d1"), (1, "d2"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Manifest, "set", fail_commit)
        merge_batch(1, (10, "d1"), (10, "d3"))
    assert column(DatePartitionedTable(folder, schema).read(), "n", "date") == [1, 1]
    merge_batch(1, (10, "d1"), (10, "d3"))
    merge_batch(0, (1, "d1"), (1, "d2"))
    assert column(DatePartitionedTable(folder, schema).read(), "n", "date") == [
        11,
        1,
        10,
    ]
    merge_batch(2, (100, "d1"))
    assert column(DatePartitionedTable(folder, schema).read(), "n", "date") == [
        111,
        1,
        10,
    ]
    assert len(list_data_files(folder / "rows/date=d1")) == 2


def test_feature_table_rewrites_only_partitions_affected_by_late_rows(spark, run):
    rows = [
        make_reading(n, state, n % 500, n * 1.5)
        for n, state in enumerate("A" * 500 + "B" * 500)
    ]
    late_rows = [make_reading(5000, "A", 100.5, 7.0), make_reading(5001, "new", 600)]
    table = FeatureTable(run)
    table.add(make_df(spark, rows), "archive")
    files_before = list_data_files(run.folder("feature_table"))
    table.add(make_df(spark, late_rows), "new")
    files_after = list_data_files(run.folder("feature_table"))

    changed_days = [*range(100 // 24, (100 + 168) // 24 + 1), 600 // 24]
    expected = {f"date={format_timestamp(24 * day)[:10]}" for day in changed_days}
    assert {path.parents[1].name for path in files_before ^ files_after} == expected
    rebuilt_df = lags.featurize_readings(make_df(spark, rows + late_rows))
    assert_results_equal(
        table.read().select("seq_no", *FEATURE_COLS),
        rebuilt_df.select("seq_no", *FEATURE_COLS),
    )
    table.add(make_df(spark, late_rows), "new")
    assert list_data_files(run.folder("feature_table")) == files_after


def test_feature_table_finds_history_for_inactive_and_sparse_states(either, tmp_path):
    hours = {"steady": range(900), "silent": range(200), "sparse": range(0, 900, 4)}
    state_hours = [(state, hour) for state in hours for hour in hours[state]]
    rows = [
        make_reading(n, state, hour, n * 1.5)
        for n, (state, hour) in enumerate(state_hours)
    ]
    new_rows = [make_reading(5000 + n, state, 900) for n, state in enumerate(hours)]
    table = FeatureTable(Run(Folder(either, str(tmp_path))))
    table.add(make_df(either, rows), "archive")
    table.add(make_df(either, new_rows), "new")
    rebuilt_df = lags.featurize_readings(make_df(either, rows + new_rows))
    assert_results_equal(
        table.read().select("seq_no", *FEATURE_COLS),
        rebuilt_df.select("seq_no", *FEATURE_COLS),
    )


def test_stale_reading_extends_refresh_window_only_for_its_state(
    spark, run, monkeypatch
):
    rows = [make_reading(n, "AB"[n % 2], n // 2, n * 1.5) for n in range(1600)]
    new_rows = [make_reading(5000, "A", -24 * 7000), make_reading(5001, "B", 800)]
    table = FeatureTable(run)
    shuffled_dfs = []
    original_last_week = feature_table._last_week
    table.add(make_df(spark, rows), "archive")

    def spy_last_week(candidates_df):
        shuffled_dfs.append(materialize(candidates_df))
        return original_last_week(candidates_df)

    monkeypatch.setattr(feature_table, "_last_week", spy_last_week)
    table.add(make_df(spark, new_rows), "new")
    assert (
        168
        <= sum(df.filter("state_code = 'B'").count() for df in shuffled_dfs)
        <= 11 * 24
    )
    rebuilt_df = lags.featurize_readings(make_df(spark, rows + new_rows))
    assert_results_equal(
        table.read().select("seq_no", *FEATURE_COLS),
        rebuilt_df.select("seq_no", *FEATURE_COLS),
    )


def test_error_report_reads_only_stored_predictions(spark, run):
    with pytest.raises(FileNotFoundError, match="no predictions"):
        predictions.write_error_report(run)
    scored = [(0, 100.0, 110.0), (0.5, 0.0, 30.0), (1, None, 70.0)]
    rows = [
        make_reading(0, "A", hour, load, global_predicted_load_mw=p)
        for hour, load, p in scored
    ]
    normalize_prediction_log(make_df(spark, rows, "prediction_log")).write.parquet(
        run.folder("predictions").path
    )
    assert [
        tuple(row.values())
        for row in to_records(predictions.write_error_report(run), "n")
    ] == [
        ("batch", "hour", "A", "2020-02-10", "01", 1, None, 70, None, None),
        ("batch", "hour", "A", "2020-02-10", "00", 2, 50, 70, 20, 0.1),
        ("batch", "state", "A", None, None, 3, 50, 70, 20, 0.1),
    ]
    assert (
        run.output / "reports/errors_v1.txt"
    ).read_text() == "batch: 3 rows with predictions\n"


def test_export_overwrites_and_supports_single_file_with_header(
    spark, awkward_dir, run
):
    scored_df = normalize_prediction_log(
        read_table(spark, awkward_dir, "prediction_log")
    )
    predictions.export_scored(scored_df, run)
    exported_df = predictions.export_scored(scored_df, run, single_file=True)
    (path,) = list_data_files(run.folder("export"))
    assert path.read_text().startswith(",".join(predictions.EXPORT_COLS) + "\n")
    assert_results_equal(exported_df, run_sql("export_predictions_csv", awkward_dir))


@pytest.mark.parametrize(
    "name, table, job",
    [
        ("stressed", "load_history", stress_copies.write_copy),
        ("export", "prediction_export", predictions.export_scored),
    ],
)
def test_job_does_not_overwrite_files_it_does_not_own(
    spark, small_dir, run, name, table, job
):
    user_file = run.folder(name) / "thesis.txt"
    user_file.write_text("only copy")
    with pytest.raises(FileExistsError, match="did not write"):
        job(read_table(spark, small_dir, table), run)
    assert (
        run.folder(name).names() == ["thesis.txt"]
        and user_file.read_text() == "only copy"
    )


def test_ownership_claim_persists_and_is_scoped_to_one_folder(folder):
    for table_dir in ((folder / "own").claim(), folder / "other"):
        (table_dir / "half-written").write_text("")
    assert (folder / "own").claim().names() == ["half-written"]
    for unowned_path in ("other", "other/half-written"):
        with pytest.raises(FileExistsError):
            (folder / unowned_path).claim()


def test_failed_write_is_not_published(folder):
    def fail_write(path):
        Path(path).mkdir(parents=True)
        raise OSError("disk full")

    with pytest.raises(OSError):
        folder.publish_once("one", fail_write)
    assert folder.names() == []
    assert folder.publish_once("one", lambda path: Path(path).mkdir())
    assert not folder.publish_once("one", fail_write)


def test_marker_returns_latest_value(folder):
    assert Marker(folder).get() is None
    for value in (3, 3, "", -12):
        Marker(folder).set(value)
        assert Marker(folder).get() == str(value)


def test_scratch_folders_are_unique_and_under_checkpoint_root(spark):
    first = create_scratch_folder(spark, "a")
    second = create_scratch_folder(spark, "a")
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first.path != second.path and first.path.startswith(root.rstrip("/"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
