"""Streaming results are consistent across batch boundaries, restarts and failures."""

import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from loadloom.operators import messages
from loadloom.sources.folders import Folder, Manifest, Run
from loadloom.sources.tables import (
    SCHEMAS,
    normalize_prediction_log,
    read_table,
    stream_parquet,
)
from loadloom.streaming import cleaning, summaries
from loadloom.streaming.runtime import await_queries
from tests.helpers import (
    add_file,
    assert_results_equal,
    column,
    make_df,
    make_message,
    make_reading,
)


def run_cleaning_stream(stream, data_dir, run):
    await_queries(cleaning.start_cleaning(stream, run))
    return cleaning.read_clean_table(run)


def run_quarantine_stream(stream, data_dir, run):
    await_queries(cleaning.start_cleaning(stream, run))
    standalone_df = cleaning.catch_up(
        messages.get_quarantined_messages(stream), run, "quarantine"
    )
    assert_results_equal(cleaning.read_rejected(run), standalone_df)
    return standalone_df


def run_upsert_stream(stream, data_dir, run):
    await_queries(summaries.start_upserts(stream, run))
    return summaries.get_current_readings_table(run).read()


def run_hourly_summary_stream(stream, data_dir, run):
    await_queries(summaries.start_hourly_summary(stream, run))
    return summaries.hourly_summary(run).read()


def run_running_errors_stream(stream, data_dir, run):
    await_queries(summaries.start_running_errors(normalize_prediction_log(stream), run))
    return summaries.running_errors(run).read()


def run_count_batches_stream(stream, data_dir, run):
    await_queries(summaries.start_count_batches(normalize_prediction_log(stream), run))
    return summaries.read_count_batches(run)


def delete_last_commit(run: Run) -> None:
    """Simulate a crash between write and checkpoint commit so the last batch is replayed."""
    for commits_dir in Path(run.output.path).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)
        position_manifest = Manifest(Folder(run.spark, commits_dir.parent / "position"))
        if plan := position_manifest.get():
            position_manifest.set(plan | {"next": plan["first"]})


def publish_readings(tmp_path, *readings):
    add_file(
        tmp_path / "topic",
        "load_messages",
        [make_message(row["seq_no"], row) for row in readings],
    )


def entries(spark, num_states: int, num_rows: int, batch_no: int):
    """Generate time-ordered history entries for the first `num_states` state codes."""
    return spark.range(0, num_states * num_rows, numPartitions=2).selectExpr(
        f"string(id % {num_states}) AS state_code",
        f"id + {batch_no} * 1000000 AS second",
        f"{batch_no}L AS batch_no",
        "id AS arrival",
        "1D AS load",
    )


def test_upserts_do_not_depend_on_batch_order(spark, run):
    load_by_offset = {9: None, 3: 30.0, 5: 50.0}
    for batch_id, (offset, load) in enumerate(load_by_offset.items()):
        batch_df = make_df(
            spark,
            [make_message(offset, make_reading(0, "A", 0, load))],
            "load_messages",
        )
        summaries.upsert_readings(
            summaries.get_current_readings_table(run),
            messages.clean_messages(batch_df),
            batch_id,
        )
    (row,) = summaries.get_current_readings_table(run).read().collect()
    assert row[2:6] == (9, 3, 3, None)


def test_running_errors_count_every_late_row_without_stream_state(spark, run, tmp_path):
    log_folder = Folder(spark, str(tmp_path / "log"))
    for hours in ([0, 24_000], [1, 230]):
        rows = [
            make_reading(hour, "A", hour, global_predicted_load_mw=9.0)
            for hour in hours
        ]
        add_file(tmp_path / "log", "prediction_log", rows)
        stream = normalize_prediction_log(
            stream_parquet(log_folder, SCHEMAS["prediction_log"])
        )
        await_queries(query := summaries.start_running_errors(stream, run))
        assert query.lastProgress.stateOperators == []
    assert column(summaries.running_errors(run).read(), "n", "date") == [2, 1, 1]
